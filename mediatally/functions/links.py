"""Extract item identifiers from drive URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediatally.functions.text import substring_after, substring_before
from mediatally.schema import column


def share_token(url: Column | str) -> Column:
    """Encode a sharing URL as a drive API share token: ``u!`` followed by the URL in unpadded, URL-safe base64."""
    return F.concat(
        F.lit("u!"), F.translate(F.base64(column(url).cast("binary")), "+/=\r\n", "-_")
    )


def query_parameter(url: Column | str, name: str) -> Column:
    """Return the percent-decoded value of the first query parameter called ``name``, or null if there is none.

    Unlike ``parse_url``, this also handles URLs that contain spaces or unescaped percent signs.
    """
    pairs = F.split(substring_after(substring_before(url, "#"), "?"), "&")
    matches = F.filter(
        pairs, lambda pair: _percent_decode(substring_before(pair, "=")) == name
    )
    return F.get(
        F.transform(matches, lambda pair: _percent_decode(substring_after(pair, "="))),
        0,
    )


def _percent_decode(text: Column) -> Column:
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
