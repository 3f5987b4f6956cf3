"""Column expressions shared by the reports.

All are native Spark expressions, so they stay inside whole-stage code generation and need
no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from testpulse.config import DEFAULT_CONFIG, Config

# Separators of the packed scope text: entries, then status and step URI within an entry.
SCOPE_ENTRY_SEP = "\u0002"
SCOPE_FIELD_SEP = "\u0003"

# Bucket labels, best first.
BUCKETS = (">95%", "90-95%", "80-90%", "<80%")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_day(datestr) -> Column:
    """The arrival day of a log row; NULL when ``datestr`` is not a valid ``YYYY-MM-DD`` day."""
    return F.try_to_date(_col(datestr), "yyyy-MM-dd")


def parent_uri(uri) -> Column:
    """The URI without its last path segment.

    The segment goes only when the URI ends in ``/`` followed by at least one other
    character; a URI without a slash or with a trailing slash is unchanged.
    """
    u = _col(uri)
    leaf = F.substring_index(u, "/", -1)
    keep = (F.instr(u, "/") == 0) | (leaf == "")
    return F.when(keep, u).otherwise(F.left(u, F.length(u) - F.length(leaf) - 1))


def leaf_name(uri) -> Column:
    """Last path segment of a URI; all of it without a slash, empty after a trailing slash."""
    return F.substring_index(_col(uri), "/", -1)


def is_pass(value, passing: str) -> Column:
    """True only on exactly ``passing``; any other value, NULL included, is false."""
    return F.coalesce(_col(value) == F.lit(passing), F.lit(False))


def city_or_unknown(city) -> Column:
    """NULL and empty city names fold into one ``unknown`` city."""
    c = _col(city)
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def round2(value) -> Column:
    """Round a double to two places by its exact binary value, ties to even.

    Java's ``DecimalFormat`` rounds the exact binary expansion half-even, the rounding
    that published reports use (1/32 of 100 gives 3.12, 1/4000 gives 0.03). Negative zero is
    normalised to zero.
    """
    v = F.call_function("format_number", _col(value), F.lit("0.00")).cast("double")
    return F.when(v == 0.0, F.lit(0.0)).otherwise(v)


def percent(part, total) -> Column:
    """``part / total * 100`` rounded as in :func:`round2`; 0 when the total is 0."""
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return F.coalesce(round2(ratio), F.lit(0.0))


def percent_or_null(part, total) -> Column:
    """As :func:`percent`, but NULL when the total is 0."""
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return round2(ratio)


def whole_percent(part, total) -> Column:
    """The ratio rounded half up to two places, times 100, in integer arithmetic.

    ``floor((200 * part + total) / (2 * total))``; this avoids the float noise of
    ``round(ratio, 2) * 100`` (57/100 would give 56.99999999999999).
    """
    p = _col(part).cast("long")
    t = _col(total).cast("long")
    return F.when(t > 0, F.floor((F.lit(200) * p + t) / (F.lit(2) * t))).cast("double")


def reliability_bucket(rate, config: Config = DEFAULT_CONFIG) -> Column:
    """Bucket of a rounded rate: above 95, from 90, from 80, the rest."""
    hi, mid, lo = config.bucket_edges
    r = _col(rate)
    return (
        F.when(r > hi, F.lit(BUCKETS[0]))
        .when(r >= mid, F.lit(BUCKETS[1]))
        .when(r >= lo, F.lit(BUCKETS[2]))
        .otherwise(F.lit(BUCKETS[3]))
    )


def severity(bucket) -> Column:
    """Display severity of a bucket; anything unknown is ``danger``."""
    b = _col(bucket)
    return (
        F.when(b == BUCKETS[0], F.lit("success"))
        .when(b == BUCKETS[1], F.lit("info"))
        .when(b == BUCKETS[2], F.lit("warning"))
        .otherwise(F.lit("danger"))
    )


def failed_actions(scopes) -> Column:
    """Names of the failed test steps in a packed scope text, in order, repeats kept.

    Entries are split at U+0002; an entry counts when it starts with ``FAIL`` U+0003
    ``test://``. Its step URI is the text between the first and any next U+0003, and the
    action name is that URI's last path segment (empty after a trailing slash). NULL scopes
    give NULL, which explodes to nothing.
    """
    prefix = "FAIL" + SCOPE_FIELD_SEP + "test://"
    entries = F.split(_col(scopes), SCOPE_ENTRY_SEP)
    failing = F.filter(entries, lambda e: e.startswith(prefix))
    return F.transform(
        failing, lambda e: F.substring_index(F.split_part(e, F.lit(SCOPE_FIELD_SEP), F.lit(2)), "/", -1)
    )


def labels_text(labels) -> Column:
    """Labels joined by commas in stored order; NULL for NULL labels, '' for none."""
    return F.array_join(_col(labels), ",")


def has_excluded_label(labels, config: Config = DEFAULT_CONFIG) -> Column:
    """True when the joined labels contain an excluded substring (case-sensitive)."""
    text = labels_text(labels)
    cond = F.lit(False)
    for s in config.excluded_label_substrings:
        cond = cond | text.contains(s)
    return cond


def stability_label(stability_type) -> Column:
    """Stability word of the failing-tests report.

    '-' for NULL or ''; ``UNSOUND`` if the text contains it, else ``STABLE`` if the text
    contains that (so an ``..._UNSTABLE`` type reads ``STABLE``); else the text after the
    last '_'.
    """
    s = _col(stability_type)
    return (
        F.when(s.isNull() | (s == ""), F.lit("-"))
        .when(s.contains("UNSOUND"), F.lit("UNSOUND"))
        .when(s.contains("STABLE"), F.lit("STABLE"))
        .otherwise(F.substring_index(s, "_", -1))
    )


def stability_suffix(stability_type) -> Column:
    """Stability word of the unsound-tests report: the text after the last '_', '-' if none."""
    s = _col(stability_type)
    return F.when(s.isNull() | (s == ""), F.lit("-")).otherwise(F.substring_index(s, "_", -1))


def reliability_band(avg) -> Column:
    """Level band of a mean reliability: below 80 down, below 90 flat, otherwise up."""
    a = _col(avg)
    return F.when(a < 80, F.lit("down")).when(a < 90, F.lit("flat")).otherwise(F.lit("up"))


def url_path_encode(text) -> Column:
    """Percent-encode UTF-8 bytes, keeping letters, digits, ``_ . - ~`` and ``/``.

    Spark's ``url_encode`` (form encoding) keeps ``*`` and writes a space as ``+`` and
    ``/`` and ``~`` as escapes; the replacements turn it into path encoding. A literal
    ``+`` is already ``%2B`` before they run.
    """
    enc = F.url_encode(_col(text))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("*"), F.lit("%2A"))


def detail_link(uri, base: str, lower: bool) -> Column:
    """Link to a page about the test: the base URL plus the encoded (optionally lower) URI."""
    u = _col(uri)
    if lower:
        u = F.lower(u)
    return F.concat(F.lit(base), url_path_encode(u))


def _leaves(schema: StructType, path: str = "") -> list[Column]:
    """Every field of a schema that is not a struct itself, structs told from null ones."""
    out = []
    for field in schema:
        name = f"{path}`{field.name}`"
        if isinstance(field.dataType, StructType):
            out += [F.col(name).isNull(), *_leaves(field.dataType, f"{name}.")]
        else:
            out.append(F.col(name))
    return out


def fingerprint(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a whole row, ``_hash0`` and ``_hash1``, to tell repeated rows without moving them.

    A hash passes over NULLs, so which fields are NULL is hashed too.
    """
    leaves = _leaves(df.schema)
    return [F.xxhash64(F.lit(seed), *leaves, *(c.isNull() for c in leaves)).alias(f"_hash{seed}") for seed in (0, 1)]


def week_start(day) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
