"""Tables maintained incrementally by streaming jobs.

Each job produces the same result regardless of late, out-of-order or duplicate rows. No rows are
dropped by a watermark, at the cost of keeping state for every message ID seen.

A job stores its table and checkpoint in one directory. Rerun with the same `output_dir`, it resumes
from the checkpoint and reads only new files.
"""
