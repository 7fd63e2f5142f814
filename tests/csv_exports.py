"""Reference CSV reader and writer built on the standard ``csv`` module, used to verify Spark's parsing."""

import csv
import io
import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal

from salescast.sources.schemas import SHOP_COLUMNS, TEXT, TIMESTAMP

NULL_VALUES = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}


def to_csv(header: Iterable[str], rows: Iterable[Sequence], **dialect) -> str:
    """Serialize a header and rows to CSV text, with CRLF line endings by default."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([list(header), *rows])
    return buffer.getvalue()


def parse_csv(table: str, text: str) -> tuple[list[tuple], int]:
    """Parse CSV text and return the typed records and the number of rejected records."""
    header, *records = list(
        filter(None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))
    ) or [[]]
    parsed = []
    for record in (record for record in records if len(record) <= len(header)):
        fields = dict(zip(header, record))
        try:
            parsed.append(
                tuple(
                    _parse_field(fields.get(name, ""), dtype)
                    for name, dtype in SHOP_COLUMNS[table].items()
                )
            )
        except ValueError:
            continue
    return parsed, len(records) - len(parsed)


def _parse_field(field: str, dtype: str) -> str | datetime | Decimal | None:
    if field in NULL_VALUES:
        return None
    if dtype == TEXT:
        return field
    if dtype == TIMESTAMP:
        timestamp = datetime.fromisoformat(field)
        if field in (
            timestamp.strftime("%Y-%m-%d %H:%M:%S"),
            timestamp.strftime("%Y-%m-%d"),
        ):
            return timestamp
    elif re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", field):
        return Decimal(field)
    raise ValueError(field)
