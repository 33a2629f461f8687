"""Structured Streaming jobs that incrementally process files added to the input tables.

Each job processes all available data, stops, and returns its stored result. Rerunning with the
same ``output_dir`` resumes from the checkpoint. Extracts can contain duplicate and arbitrarily
late rows, so no job sets a watermark and late data is never dropped.
"""
