"""URL validation and normalisation as native expressions.

A submitted URL may be fetched only when it is an http(s) URL with a
non-empty, public host and a valid port.  Valid URLs are normalised so that
strings differing only in surrounding white space, scheme or host case, or
fragment map to one fetchable URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelens.functions.text import WHITE_SPACE_CHARS

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"

REASONS = ("missing", "bad_scheme", "bad_host", "private_host", "bad_port")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(value: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.trim(_col(value), F.lit(WHITE_SPACE_CHARS))


# One decimal octet of an IPv4 literal (1-3 digits, value 0-255).
_OCTET = r"(?:[0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])"
# Ends the host part of an authority.
_HOST_END = r"(?:[:/?#]|$)"
# A port of at most nine digits with a value of 1-65535.
_PORT = (r"(?=[0-9]{1,9}(?:[/?#]|$))0*"
         r"(?:[1-9][0-9]{0,3}|[1-5][0-9]{4}|6[0-4][0-9]{3}|65[0-4][0-9]{2}|655[0-2][0-9]|6553[0-5])")
_PRIVATE = (r"(?!(?:localhost|\[::1\])" + _HOST_END + ")"
            r"(?!(?:127|0?10)\." + _OCTET + r"\." + _OCTET + r"\." + _OCTET + _HOST_END + ")"
            r"(?!172\.(?:0?1[6-9]|0?2[0-9]|0?3[01])\." + _OCTET + r"\." + _OCTET + _HOST_END + ")"
            r"(?!192\.168\." + _OCTET + r"\." + _OCTET + _HOST_END + ")"
            r"(?!169\.254\." + _OCTET + r"\." + _OCTET + _HOST_END + ")")
_BRACKETED_HOST = r"\[[^\]/?#]*\]"
# The whole rule set of ``check_urls`` as one pattern over the trimmed URL.
FETCHABLE_PATTERN = (r"(?is)^https?://" + _PRIVATE
                     + r"(?:" + _BRACKETED_HOST + r"(?::" + _PORT + r")?"
                     + r"|(?!" + _BRACKETED_HOST + r"(?::[^/?#]*)?(?:[/?#]|$))[^:/?#]+(?::" + _PORT + r")?)"
                     + r"(?:[/?#].*)?$")


def fetchable_url(raw: Column | str) -> Column:
    """True when the raw URL may be fetched (``check_urls`` gives no reason).

    A single pattern match, so it stays cheap when used as a filter.
    """
    return F.coalesce(trim_white_space(raw).rlike(FETCHABLE_PATTERN), F.lit(False))


def normalize_url(raw: Column | str) -> Column:
    """Trimmed URL with lower-case scheme and host and no fragment (apply to
    fetchable URLs only)."""
    no_fragment = F.regexp_replace(trim_white_space(raw), "(?s)#.*$", "")
    head = F.regexp_extract(no_fragment, r"(?s)^([A-Za-z]+://[^/?#]*)", 1)
    tail = F.regexp_extract(no_fragment, r"(?s)^[A-Za-z]+://[^/?#]*(.*)$", 1)
    return F.concat(F.lower(head), tail)


def check_urls(df: DataFrame, raw_col: str = "url", url_out: str = "url",
               reason_out: str = "reason") -> DataFrame:
    """Add the refusal reason and the normalised URL of ``raw_col``.

    ``reason_out`` is the first that applies of missing, bad_scheme,
    bad_host, private_host and bad_port, or NULL when the URL may be
    fetched; ``url_out`` is the normalised URL, or NULL when refused.  The
    parts are computed in stages so that each is evaluated once per row.
    """
    raw = F.col(raw_col)
    staged = df.withColumn("_u_trim", trim_white_space(raw))
    staged = staged.withColumn(
        "_u_auth", F.regexp_extract("_u_trim", r"(?s)^[A-Za-z]+://([^/?#]*)", 1))
    bracketed = F.col("_u_auth").rlike(r"^\[[^\]]*\](:.*)?$")
    staged = staged.withColumns({
        "_u_host": F.lower(F.when(bracketed, F.regexp_extract("_u_auth", r"^(\[[^\]]*\])", 1))
                           .otherwise(F.regexp_extract("_u_auth", r"^([^:]*)", 1))),
        "_u_port": F.when(bracketed, F.regexp_extract("_u_auth", r"^\[[^\]]*\](.*)$", 1))
                    .otherwise(F.regexp_extract("_u_auth", r"^[^:]*(.*)$", 1)),
    })
    digits = F.substring("_u_port", 2, 1 << 20)
    port_value = F.when(digits.rlike("^[0-9]{1,9}$"), digits.try_cast("int"))
    port_bad = F.col("_u_port").startswith(":") & ~F.coalesce(port_value.between(1, 65535), F.lit(False))
    reason = (F.when(raw.isNull() | (F.col("_u_trim") == ""), F.lit("missing"))
              .when(~F.col("_u_trim").rlike("(?i)^https?://"), F.lit("bad_scheme"))
              .when(F.col("_u_host") == "", F.lit("bad_host"))
              .when(_private_host(F.col("_u_host")), F.lit("private_host"))
              .when(port_bad, F.lit("bad_port")))
    staged = staged.withColumn("_u_reason", reason)
    no_fragment = F.regexp_replace("_u_trim", "(?s)#.*$", "")
    staged = staged.withColumn("_u_nofrag", no_fragment)
    head = F.regexp_extract("_u_nofrag", r"(?s)^([A-Za-z]+://[^/?#]*)", 1)
    tail = F.regexp_extract("_u_nofrag", r"(?s)^[A-Za-z]+://[^/?#]*(.*)$", 1)
    staged = staged.withColumns({
        url_out: F.when(F.col("_u_reason").isNull(), F.concat(F.lower(head), tail)),
        reason_out: F.col("_u_reason"),
    })
    return staged.drop("_u_trim", "_u_auth", "_u_host", "_u_port", "_u_reason", "_u_nofrag")


def _private_host(host: Column) -> Column:
    octet = [F.regexp_extract(host, _IPV4, i).try_cast("int") for i in range(1, 5)]
    is_ipv4 = host.rlike(_IPV4) & octet[0].between(0, 255) & octet[1].between(0, 255) \
        & octet[2].between(0, 255) & octet[3].between(0, 255)
    private_v4 = (octet[0] == 127) | (octet[0] == 10) \
        | ((octet[0] == 172) & octet[1].between(16, 31)) \
        | ((octet[0] == 192) & (octet[1] == 168)) \
        | ((octet[0] == 169) & (octet[1] == 254))
    return (host == "localhost") | (host == "[::1]") | (is_ipv4 & private_v4)


def url_host(url: Column | str) -> Column:
    """Host of a normalised URL: after '://' up to '/', '?', '#' or ':'."""
    return F.lower(F.regexp_extract(_col(url), r"://([^/?#:]*)", 1))
