"""Writers: tab-separated result files, headerless CSV and typed tables."""

from arcflow.sinks.text import (
    csv_compaction_sink,
    daily_result_scan,
    tsv_result_sink,
    write_single_text_file,
)

__all__ = ["csv_compaction_sink", "daily_result_scan", "tsv_result_sink", "write_single_text_file"]
