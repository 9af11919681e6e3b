"""CSV delimiter and encoding settings. Reads and writes never substitute invalid characters."""

import codecs
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.errors import DialectError, UnencodableTextError

_UNENCODABLE_MESSAGE = " has no character for U+"


@dataclass(frozen=True)
class Dialect:
    """The field separator and candidate encodings of a CSV file.

    A file is read with the first of ``encodings`` that decodes all of its bytes. List stricter
    encodings first, since a single-byte encoding accepts almost any input. Files are written with
    the first encoding. A single encoding may be passed as a string.
    """

    separator: str = ","
    encodings: tuple[str, ...] = ("UTF-8",)

    def __post_init__(self):
        names = [self.encodings] if isinstance(self.encodings, str) else self.encodings
        object.__setattr__(self, "encodings", tuple(names))
        if not re.fullmatch(r'[^\w"\r\n\U00010000-\U0010ffff]', self.separator):
            raise DialectError(f"{self.separator!r} cannot separate fields")
        if not self.encodings:
            raise DialectError("name at least one encoding")
        for encoding in self.encodings:
            try:
                self.separator.encode(encoding)
            except (LookupError, UnicodeError) as error:
                raise DialectError(
                    f"cannot use the encoding {encoding}: {error}"
                ) from None

    @property
    def encoding(self) -> str:
        return self.encodings[0]

    @property
    def prefers_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name == "utf-8"

    def encodable(self, text: Column) -> Column:
        """Return ``text`` unchanged, failing the job at evaluation if it cannot be encoded."""
        if codecs.lookup(self.encoding).name.startswith("utf-"):
            return text
        invalid_char = F.regexp_substr(
            text, F.lit(_build_unencodable_pattern(self.encoding))
        )
        message = F.format_string(
            f"%s{_UNENCODABLE_MESSAGE}%04X", F.lit(self.encoding), F.ascii(invalid_char)
        )
        return F.when(invalid_char.isNull(), text).otherwise(F.raise_error(message))


COMMA_UTF8 = Dialect()


@contextmanager
def reporting_unencodable_text() -> Iterator[None]:
    """Re-raise a job failure caused by ``Dialect.encodable`` as an ``UnencodableTextError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(
            rf"[\w-]+{re.escape(_UNENCODABLE_MESSAGE)}[0-9A-F]+", str(error)
        ):
            raise UnencodableTextError(match[0]) from None
        raise


def detect_byte_order(encoding: str, first_bytes: bytes) -> tuple[str, int]:
    """Return a codec that can decode any range of a file's lines, and the BOM length in bytes."""
    name = codecs.lookup(encoding).name.removesuffix("-sig")
    # UTF-16 and UTF-32 default to big-endian when there is no BOM.
    candidates = (
        [f"{name}-be", f"{name}-le"] if name in ("utf-16", "utf-32") else [name]
    )
    for codec in candidates:
        bom = "\N{BYTE ORDER MARK}".encode(codec, errors="ignore")
        if first_bytes.startswith(bom):
            return codec, len(bom)
    return candidates[0], 0


@cache
def _build_unencodable_pattern(encoding: str) -> str:
    """Build a Java regex class matching characters that do not round-trip through the encoding."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    supported = sorted(
        set(map(ord, all_chars.encode(encoding, errors="ignore").decode(encoding)))
    )
    ranges = []
    for _, run in groupby(enumerate(supported), lambda pair: pair[1] - pair[0]):
        code_points = [code_point for _, code_point in run]
        ranges.append(rf"\x{{{code_points[0]:x}}}-\x{{{code_points[-1]:x}}}")
    return f"[^{''.join(ranges)}]"
