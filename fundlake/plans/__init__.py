"""Jobs: each reads the tables in ``data_dir``, applies operators and returns its result.

Jobs that also write output take an ``out_dir``; see :class:`fundlake.sinks.output.JobOutput` for its layout.
"""
