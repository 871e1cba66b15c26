"""Keyed event analytics on Spark: parse raw feeds, aggregate per key and window, export.

Operators are plain DataFrame functions (``eventide.operators``), scalar
column helpers live in ``eventide.functions``, readers in ``eventide.sources``,
writers in ``eventide.sinks``, live jobs in ``eventide.streaming`` and the
named end-to-end jobs over stored tables in ``eventide.plans``.
"""

from eventide.session import build_session, cut_lineage, new_work_dir, shared_root

__all__ = ["build_session", "cut_lineage", "new_work_dir", "shared_root"]
