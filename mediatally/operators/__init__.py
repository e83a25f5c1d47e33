"""Table operators: functions from DataFrames to a DataFrame that never read the clock.

Most only build a plan. Those that rank, walk trees or look for hot keys also run jobs, and keep their intermediate
results in the shared folder.
"""
