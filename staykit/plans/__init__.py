"""Runnable jobs and queries over a folder of raw tables.

Every public function here takes ``(spark, source_dir)`` and returns a
DataFrame. Jobs that store or export tables write under the session's
workspace (see ``staykit.sources.store``).
"""
