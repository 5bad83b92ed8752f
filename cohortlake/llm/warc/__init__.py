"""Write web pages to WARC archives and read archives of any size in parallel."""

from cohortlake.llm.warc.reader import read_warc, resolve_revisits
from cohortlake.llm.warc.writer import write_warc

__all__ = ["read_warc", "resolve_revisits", "write_warc"]
