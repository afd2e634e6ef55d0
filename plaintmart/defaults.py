"""Default date and timestamp arguments for the named queries.

Jobs never read the system clock themselves, so results are deterministic for a given input.
"""

from datetime import date, datetime

AS_OF = date(2026, 8, 31)
SCRAPED_AT = datetime(2026, 8, 31, 6, 0)
