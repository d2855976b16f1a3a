"""Jobs that turn landed payloads into typed rows.

Every job takes a DataFrame of landed files ``(path, modification_time,
length, content)`` -- the shape a ``binaryFile`` scan produces -- and
returns a :class:`Parsed` pair: the rows, and the files it rejected with a
reason.  Parsing is a narrow stage over all files at once; no job collects
payloads to the driver.
"""

from gridframe.sources.landed import Parsed, landed_files, scan_documents

__all__ = ["Parsed", "landed_files", "scan_documents"]
