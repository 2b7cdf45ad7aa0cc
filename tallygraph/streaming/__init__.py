"""Structured Streaming and incremental (upsert / merge) versions of the jobs.

Streams read any streaming DataFrame with the input table's columns (a file source over
a landing folder, Kafka, ...).  Results are kept in output tables that survive restarts:

* aggregations run in ``update`` mode and append each micro-batch's updated rows, tagged
  with the batch id, to a change table; the current value of a key is its row with the
  largest batch id (see :func:`changelog.read_latest`).  A replayed micro-batch appends
  identical rows, so a restart neither loses nor double counts.
* row-producing streams (links, late lines, quarantined bodies) use the file sink, whose
  metadata log commits each micro-batch exactly once.
"""
