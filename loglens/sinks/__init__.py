"""Writers: report CSVs, daily text folders and the keyed line store."""
from loglens.sinks.line_store import LineStore
from loglens.sinks.reports import read_report, write_report, write_report_atomically

__all__ = ["LineStore", "read_report", "write_report", "write_report_atomically"]
