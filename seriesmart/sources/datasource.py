"""The statistics service as a Spark data source, for interactive reads of a few series.

    spark.dataSource.register(SeriesService)
    rates = (spark.read.format("series_service").option("address", "https://<service>/<path>/{series_id}/<data>").load()
             .filter("series_id in (1, 11) and obs_date >= '2020-01-01'"))

Filters on series and date become requests, so nothing else is asked for; this needs
``spark.sql.python.filterPushdown.enabled``, which :func:`seriesmart.session.build_session`
sets. ``spark.readStream`` gives the same rows as the service gets new points. Requests are planned by the Spark driver. For whole registries use the jobs in
``seriesmart.plans.service``, which plan them as a table.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal, localcontext

from pyspark.sql import datasource as D

from seriesmart.functions import payloads as P
from seriesmart.functions.dates import DAY_FIRST_DATE
from seriesmart.sources import fetch
from seriesmart.sources.api import WINDOW_YEARS

DAY = dt.timedelta(1)
NO_ANSWER = "no_answer"     # in place of a malformed item's reason: the request failed


@dataclass
class Request(D.InputPartition):
    series_id: int
    query: str


def plan_windows(first: dt.date, last: dt.date, years: int = WINDOW_YEARS) -> Iterator[tuple[dt.date, dt.date]]:
    """Consecutive windows of at most ``years`` from ``first`` to ``last``."""
    while first <= last:
        day = 28 if (first.month, first.day) == (2, 29) else first.day
        end = min(first.replace(year=first.year + years, day=day), last)
        yield first, end
        first = end + DAY


def window_requests(series_id: int, first: dt.date, last: dt.date) -> list[Request]:
    """The requests for all points of a series from ``first`` to ``last``."""
    return [Request(series_id, f"?formato=json&dataInicial={a:%d/%m/%Y}&dataFinal={b:%d/%m/%Y}") for a, b in plan_windows(first, last)]


def _date(text: object) -> dt.date | None:
    found = re.fullmatch(DAY_FIRST_DATE, text.strip(" "), re.ASCII) if isinstance(text, str) else None
    try:
        return dt.date(*map(int, found.groups()[::-1])) if found else None
    except ValueError:
        return None


def _value(valor: object) -> Decimal | None:
    if isinstance(valor, str) and re.fullmatch(P.VALUE_TEXT, valor.strip(" "), re.ASCII):
        valor = Decimal(valor.strip(" "))
    if not isinstance(valor, Decimal) or not valor.is_finite() or abs(valor) >= 10 ** 12:
        return None
    with localcontext(prec=60, rounding="ROUND_HALF_UP"):
        rounded = valor.quantize(Decimal("1e-8"))
    return rounded if abs(rounded) < 10 ** 12 else None


def body_rows(series_id: int, body: str) -> Iterator[tuple]:
    """``(series_id, position, obs_date, value, reason)`` for each item of an answer."""
    try:
        items = json.loads(body, parse_float=Decimal, parse_int=Decimal, parse_constant=str)
    except ValueError:
        items = None
    if not isinstance(items, list):
        yield series_id, None, None, None, P.REASON_BAD_BODY
        return
    for position, item in enumerate(items):
        is_object = isinstance(item, dict)
        date, value = (_date(item.get("data")), _value(item.get("valor"))) if is_object else (None, None)
        reason = (P.REASON_NOT_OBJECT if not is_object else P.REASON_BAD_DATE if date is None
                  else P.REASON_BAD_VALUE if value is None else None)
        yield series_id, position, date, value, reason


class SeriesReader(D.DataSourceReader):
    """Plans a request for each series and window, or for each series' latest points."""

    def __init__(self, options: dict, send: Callable[[str, float], tuple[int, str]]):
        self.address, self.send = options["address"], send
        self.pause = float(options.get("pause", fetch.PAUSE))
        self.latest = int(options["latest"]) if "latest" in options else None
        self.series = {int(code) for code in options["series"].split(",")} if "series" in options else None
        self.first = dt.date.fromisoformat(options.get("from", "1980-01-01"))
        self.last = dt.date.fromisoformat(options["to"]) if "to" in options else dt.date.today()

    def pushFilters(self, filters: list[D.Filter]) -> Iterator[D.Filter]:
        for item in filters:
            column, value = getattr(item, "attribute", None), getattr(item, "value", None)
            if column == ("series_id",) and isinstance(item, (D.EqualTo, D.In)):
                wanted = {value} if isinstance(item, D.EqualTo) else set(value)
                self.series = wanted if self.series is None else self.series & wanted
            elif column == ("obs_date",) and value is not None:
                if isinstance(item, (D.EqualTo, D.GreaterThan, D.GreaterThanOrEqual)):
                    self.first = max(self.first, value + DAY * isinstance(item, D.GreaterThan))
                if isinstance(item, (D.EqualTo, D.LessThan, D.LessThanOrEqual)):
                    self.last = min(self.last, value - DAY * isinstance(item, D.LessThan))
            yield item  # Spark checks the rows too: the latest points may lie outside

    def partitions(self) -> list[Request]:
        if self.series is None:
            raise ValueError("name the series, by a filter on series_id or the option 'series'")
        codes = sorted(code for code in self.series if code is not None)
        if self.latest:
            return [Request(code, fetch.latest_text(self.latest)) for code in codes]
        return [request for code in codes for request in window_requests(code, self.first, self.last)]

    def read(self, partition: Request | None) -> Iterator[tuple]:
        if partition is None:   # no requests at all
            return
        _, status, body = fetch.ask(self.address.format(series_id=partition.series_id) + partition.query, self.send, self.pause)
        if status == 200:
            yield from body_rows(partition.series_id, body)
        else:
            yield partition.series_id, None, None, None, NO_ANSWER


class SeriesStream(D.DataSourceStreamReader):
    """The points that each series gets, batch by batch.

    An offset holds the date of the last point taken of every series. A batch asks for the dates
    between two offsets, so one that is run again after a stop has the same points: none is
    lost or repeated. A value that the service adds later for a date already passed isn't seen.
    """

    def __init__(self, options: dict, send: Callable[[str, float], tuple[int, str]]):
        reader = SeriesReader(options, send)
        if not reader.series:
            raise ValueError("name the series of a stream by the option 'series'")
        self.address, self.send, self.pause = reader.address, send, reader.pause
        self.newest = reader.latest or 5    # points looked at for the last date, as some may be malformed
        self.before = {str(code): (reader.first - DAY).isoformat() for code in sorted(reader.series)}
        self.taken: dict[str, str] | None = None

    def answer(self, request: Request) -> tuple[int | None, str | None]:
        return fetch.ask(self.address.format(series_id=request.series_id) + request.query, self.send, self.pause)[1:]

    def initialOffset(self) -> dict[str, str]:
        self.taken = self.before
        return self.before

    def last_date(self, code: str) -> str | None:
        """The date of the newest point, or null if the service doesn't tell."""
        status, body = self.answer(Request(int(code), fetch.latest_text(self.newest)))
        dates = [row[2].isoformat() for row in body_rows(int(code), body) if row[4] is None] if status == 200 else []
        return max(dates, default=None)

    def latestOffset(self) -> dict[str, str]:
        with ThreadPoolExecutor(8) as pool:
            found = dict(zip(self.before, pool.map(self.last_date, self.before)))
        if self.taken is None and None in found.values():
            # Spark hasn't said yet where the stream stands, so a silent series can't be left there.
            raise RuntimeError(f"no latest points of series {[code for code, date in found.items() if date is None]}")
        taken = {**self.before, **(self.taken or {})}
        self.taken = taken | {code: max(date, taken[code]) for code, date in found.items() if date}
        return self.taken

    def partitions(self, start: dict[str, str], end: dict[str, str]) -> list[Request]:
        self.taken = self.taken or end      # a restarted stream plans its last batch first
        start = {**self.before, **start}
        return [request for code, last in end.items() if code in start
                for request in window_requests(int(code), dt.date.fromisoformat(start[code]) + DAY, dt.date.fromisoformat(last))]

    def read(self, partition: Request) -> Iterator[tuple]:
        status, body = self.answer(partition)
        if status != 200:   # going on would lose the points
            raise RuntimeError(f"series {partition.series_id}: no answer to {partition.query} (status {status})")
        yield from body_rows(partition.series_id, body)


class SeriesService(D.DataSource):
    """Observations straight from the service: ``(series_id, position, obs_date, value, reason)``.

    Options: ``address`` with ``{series_id}`` where the series code goes; ``series``, codes joined
    by commas, unless a filter names them; ``from`` and ``to``, 1980 and today by default; or
    ``latest`` for the last so many points. ``reason`` is null for valid items. It tells what is
    wrong with a malformed one, and ``no_answer`` stands for a failed request, which stops no
    other. A subclass can replace ``send`` to answer requests from elsewhere.

    A stream needs the option ``series``. It begins at ``from`` and goes on with each new point. A
    failed request for a batch stops it; started again, it takes up that batch.
    """

    send: Callable[[str, float], tuple[int, str]] = staticmethod(fetch.http_get)

    @classmethod
    def name(cls) -> str:
        return "series_service"

    def schema(self) -> str:
        return "series_id long, position int, obs_date date, value decimal(20,8), reason string"

    def reader(self, schema) -> SeriesReader:
        return SeriesReader(self.options, self.send)

    def streamReader(self, schema) -> SeriesStream:
        return SeriesStream(self.options, self.send)
