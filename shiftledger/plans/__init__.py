"""Batch jobs that read from and write to a `Warehouse`.

Each job takes its run time as `as_of`, commits every change atomically and returns a `JobReport`. An
interrupted job can safely be rerun with the same arguments. Run jobs inside a `staging_scope`, as the
CLI does, so that their intermediate files are cleaned up afterwards.
"""
