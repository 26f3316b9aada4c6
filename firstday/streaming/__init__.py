"""Streaming jobs for the message feed and incoming CSV files.

Each job stores its tables and checkpoint in `output_dir`, processes the available data, and returns
its main table. Restarting with the same folder resumes from the checkpoint. No job uses a watermark:
late data is never dropped, and results do not depend on arrival order or batch boundaries.
"""
