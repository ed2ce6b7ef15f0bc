"""Structured Streaming jobs that update tables incrementally as files arrive. Late-arriving rows are never dropped.

Each job processes all available data and stops. Rerunning it with the same `output_dir` resumes from its checkpoint.
"""
