"""The service as a data source, answered from a file. All answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from decimal import Decimal
from pathlib import Path

import pytest

from seriesmart.operators import loads
from seriesmart.sources import api
from seriesmart.sources.datasource import SeriesService, body_rows, plan_windows

D = dt.date


class RecordedService(SeriesService):
    """Answers from ``<folder>/<series>.json`` and notes every request beside it."""

    @staticmethod
    def send(url: str, timeout: float) -> tuple[int, str]:
        folder, series, query = re.fullmatch(r"(.*)/(\d+)/data(.*)", url).groups()
        Path(folder, f"asked-{series}-{uuid.uuid4().hex}").write_text(query)
        if not (file := Path(folder, f"{series}.json")).exists():
            return 404, "unknown"
        if "dataInicial" in query and Path(folder, f"busy-{series}").exists():
            return 503, "busy"
        items = json.loads(file.read_text())
        if found := re.match(r"/ultimos/(\d+)", query):
            return 200, json.dumps(items[-int(found[1]):])
        first, last = (dt.datetime.strptime(day, "%d/%m/%Y") for day in re.findall(r"\d\d/\d\d/\d{4}", query))
        return 200, json.dumps([i for i in items if first <= dt.datetime.strptime(i["data"], "%d/%m/%Y") <= last])


@pytest.fixture
def service(spark, tmp_path):
    for series in (1, 2, 3):
        days = [D(1990, 1, 1) + dt.timedelta(200 * n) for n in range(65)]
        (tmp_path / f"{series}.json").write_text(json.dumps([{"data": f"{d:%d/%m/%Y}", "valor": f"{series}.{n}"} for n, d in enumerate(days)]))
    spark.dataSource.register(RecordedService)
    reader = spark.read.format("series_service").option("address", f"{tmp_path}/{{series_id}}/data").option("to", "2026-06-30")

    def asked() -> list[str]:
        notes = sorted(tmp_path.glob("asked-*"))
        return [note.name.split("-")[1] for note in notes if note.rename(tmp_path / f"seen{note.name}")]

    return reader, asked, tmp_path


def test_filters_lower_the_number_of_requests(service):
    reader, asked, folder = service
    rows = reader.option("series", "1,2,3").option("from", "1990-01-01").load()
    whole = {(r.series_id, r.obs_date, r.value) for r in rows.collect()}
    expected = {(s, dt.datetime.strptime(i["data"], "%d/%m/%Y").date(), Decimal(i["valor"]))
                for s in (1, 2, 3) for i in json.loads((folder / f"{s}.json").read_text())}
    assert whole == expected and asked() == ["1"] * 4 + ["2"] * 4 + ["3"] * 4
    some = rows.filter("series_id in (1, 3) and obs_date > '2001-05-01' and obs_date <= '2009-01-01'").collect()
    assert {(r.series_id, r.obs_date, r.value) for r in some} == {r for r in expected if r[0] != 2 and D(2001, 5, 1) < r[1] <= D(2009, 1, 1)}
    assert asked() == ["1", "3"]
    assert rows.filter("series_id = 2 and obs_date < '1980-01-01'").count() == 0 and asked() == []


def test_latest_points_and_failed_requests(service):
    reader, asked, _ = service
    rows = reader.option("latest", "5").load().filter("series_id in (2, 7)").collect()
    assert [(r.series_id, r.reason) for r in sorted(rows)] == [(2, None)] * 5 + [(7, "no_answer")]
    assert asked() == ["2", "7"]
    with pytest.raises(Exception, match="name the series"):
        reader.load().count()


def test_restarted_stream_neither_loses_nor_repeats_points(spark, tmp_path):
    spark.dataSource.register(RecordedService)
    points = {1: [], 2: []}

    def publish(series: int, *days: int) -> None:
        points[series] += [{"data": f"{day:02}/03/2024", "valor": f"{series}.{day}"} for day in days]
        (tmp_path / f"{series}.json").write_text(json.dumps(points[series]))

    def run(**trigger) -> list[tuple[int, int]]:
        stream = (spark.readStream.format("series_service").option("address", f"{tmp_path}/{{series_id}}/data")
                  .option("series", "1,2").option("from", "2024-03-02").option("pause", "0").load())
        query = (stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint").option("path", f"{tmp_path}/points")
                 .format("parquet").trigger(**trigger or {"availableNow": True}).start())
        try:
            if trigger:
                query.processAllAvailable()
            else:
                query.awaitTermination(120)
        finally:
            query.stop()
        return sorted((r.series_id, r.obs_date.day) for r in spark.read.parquet(f"{tmp_path}/points").collect())

    publish(1, 1, 2, 3)
    publish(2, 2)
    assert run() == [(1, 2), (1, 3), (2, 2)]
    assert run() == [(1, 2), (1, 3), (2, 2)]
    publish(1, 4, 5)
    publish(2, 6)
    (tmp_path / "busy-2").touch()
    with pytest.raises(Exception, match="series 2: no answer"):
        run()
    (tmp_path / "busy-2").rename(tmp_path / "free-2")
    publish(1, 7)
    whole = [(1, 2), (1, 3), (1, 4), (1, 5), (1, 7), (2, 2), (2, 6)]
    assert run(processingTime="1 second") == whole
    (tmp_path / "2.json").rename(tmp_path / "gone.json")    # a series that doesn't answer stays where it is
    publish(1, 8)
    assert run(processingTime="1 second") == sorted([*whole, (1, 8)])
    publish(2, 9)
    assert run() == sorted([*whole, (1, 8), (2, 9)])


def test_items_are_judged_as_in_the_jobs(spark):
    bodies = ['[{"data":"1/2/2024","valor":"1.5"},{"data":"30/02/2024","valor":"1"},{"data":"01/02/2024","valor":"1,5"},7,"x",null,'
              '{"valor":"1"},{"data":"01/02/2024"},{"data":"01/02/2024","valor":2.25},{"data":"01/02/2024","valor":1000000000000},'
              '{"data":"01/02/24","valor":"1"},{"data":"2024-02-01","valor":"1"},{"data":"01/02/2024","valor":null},'
              '{"data":"01/02/2024","valor":"-0.123456785"},{"data":"01/02/2024","valor":"NaN"},{"data":"01/02/2024","valor":" 3 "}]',
              r'["{\"data\":\"01/02/2024\",\"valor\":\"1\"}",{"data":"01/02/2024","valor":"4"}]',
              '[{"data":"01/02/2024","valor":"5"}] [{"data":"02/02/2024","valor":"6"}]', '[{"data":"01/02/2024","valor":"5"}],[]', '[1]]', '[1] x',
              '[{"data":"soon","valor":"7","data":"01/02/2024"},{"data":"01/02/2024","valor":"8"}]', ' [ ] ', '[[{"data":"01/02/2024"}]]',
              "<html>busy</html>", "", "{}", "[]", '[{"data":']
    answers = spark.createDataFrame([(i, 0, 200, body) for i, body in enumerate(bodies)], "series_id long, window_no int, http_status int, body string")
    jobs = {tuple(r) for r in loads.answer_items(answers).drop("window_no").collect()}
    assert {row for i, body in enumerate(bodies) for row in body_rows(i, body)} == jobs


def test_windows_are_those_of_the_jobs(spark):
    starts = [D(1984, 1, 1), D(1982, 2, 28), D(1992, 2, 29), D(2026, 6, 30), D(2026, 7, 1)]
    registry = spark.createDataFrame(list(enumerate(starts)), "series_id long, start_date date")
    rows = api.request_windows(registry, D(2026, 6, 30)).collect()
    for series, start in enumerate(starts):
        assert list(plan_windows(start, D(2026, 6, 30))) == sorted((r.date_from, r.date_to) for r in rows if r.series_id == series)
