"""Text normalisation for the ERP's enum columns.

Raw extracts hold enum values with stray case and white space, including the
no-break space that plain ``trim`` leaves alone. Business rules compare the
cleaned text; data-quality checks compare the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode separators (the no-break space) included.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def clean_enum(col: Column | str) -> Column:
    """Trim white space of any kind from both ends and lower-case; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, EDGE_SPACE, ""))
