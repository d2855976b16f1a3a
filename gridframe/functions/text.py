"""Text helpers: placeholders, locale numbers, code lookups, markup and encodings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.functions._cols import as_col


def null_sentinels(text, tokens: Iterable[str] = ("ND", "-", "")) -> Column:
    """Placeholder texts (``ND``, ``-``, empty by default) become NULL."""
    c = as_col(text)
    return F.when(~c.isin(*list(tokens)), c)


def locale_number(text) -> Column:
    """Number written with ``.`` between thousands and ``,`` as decimal mark: ``1.234,5`` is 1234.5."""
    c = F.trim(as_col(text))
    plain = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return plain.try_cast("double")


def decode_code(key, mapping: Mapping[str, str], prefix: str = "", keep_unknown: bool = False) -> Column:
    """Look a code up in a small literal mapping.

    ``prefix`` is stripped from the key first (for URI codes such as
    ``/v1/types/2``).  Unknown codes give NULL, or pass through unchanged
    with ``keep_unknown``.
    """
    k = as_col(key)
    if prefix:
        k = F.when(k.startswith(prefix), F.substring(k, len(prefix) + 1, 1 << 30)).otherwise(k)
    pairs = []
    for code, name in mapping.items():
        pairs += [F.lit(code), F.lit(name)]
    found = F.try_element_at(F.create_map(*pairs), k) if pairs else F.lit(None).cast("string")
    return F.coalesce(found, k) if keep_unknown else found


def strip_html(text) -> Column:
    """Remove markup tags from a description."""
    return F.regexp_replace(as_col(text), r"<[^<>]*>", "")


def _cp1252_upper_controls() -> tuple[str, str]:
    # Bytes 0x80-0x9F read as ISO-8859-1 are C1 controls; Windows-1252 puts
    # printable characters there.  Build the translation from Python's codec;
    # the five bytes Windows-1252 leaves undefined keep their Latin-1 reading.
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_SRC, _CP1252_DST = _cp1252_upper_controls()


def decode_text(raw, charset: str = "UTF-8") -> Column:
    """Bytes as text in ``charset``.

    ``windows-1252`` is read as ISO-8859-1 and its 0x80-0x9F range translated.
    ``utf-8-or-latin-1`` reads UTF-8 when the bytes are valid UTF-8 and
    ISO-8859-1 otherwise.
    """
    b = as_col(raw)
    cs = charset.lower().replace("_", "-")
    if cs in ("windows-1252", "cp1252"):
        return F.translate(F.decode(b, "ISO-8859-1"), _CP1252_SRC, _CP1252_DST)
    if cs in ("latin-1", "latin1", "iso-8859-1"):
        return F.decode(b, "ISO-8859-1")
    if cs == "utf-8-or-latin-1":
        return F.when(F.is_valid_utf8(b.cast("string")), F.decode(b, "UTF-8")).otherwise(F.decode(b, "ISO-8859-1"))
    return F.decode(b, charset)
