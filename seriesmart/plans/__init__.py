"""Jobs: the operators composed over the stored tables of one folder.

Each public function takes ``(spark, root)`` where ``root`` is the folder
holding the project's tables, and returns a DataFrame.  Jobs that write
tables do so under a fresh folder of the session's checkpoint root and return
what they read back.
"""
