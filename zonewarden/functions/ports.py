"""Port values as Spark column expressions.

A requested port is two text bounds.  They become one value: a number
(``443``), a range (``9000-9100``) or the wildcard ``any``.  Rules carry
protocol-qualified values such as ``TCP:443``; :func:`split_qualified` turns
those back into protocol and numeric bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewarden.functions.fence import fence
from zonewarden.functions.text import clean_cell

MAX_PORT = 65535
# IANA protocol numbers that export files use in place of names.
PROTOCOL_NUMBERS = {"6": "TCP", "17": "UDP"}


def clean_bound(c: Column) -> Column:
    """Trim a bound, drop a trailing ``.0`` and what follows; ``nan`` is NULL."""
    return clean_cell(F.regexp_replace(clean_cell(c), r"\.0.*$", ""))


def _wild_bound(b: Column) -> Column:
    return b.isNull() | b.isin("0", str(MAX_PORT)) | (F.lower(b) == "any")


def _int_bound(b: Column) -> Column:
    n = F.when(b.rlike(r"^[0-9]+$"), b.try_cast("int"))
    return F.when((n >= 0) & (n <= MAX_PORT), n)


def with_port_pair(df, low: str, high: str, out: str):
    """Add columns ``{out}_port``, ``{out}_lo``, ``{out}_hi``, ``{out}_valid``.

    Same rules as :func:`normalize_port_pair`.  The cleaned bounds and their
    numeric values are computed in projections of their own, so the pair logic
    reads each once per row.
    """
    lt, ht, ln_, hn = (f"__{out}_{n}" for n in ("lt", "ht", "ln", "hn"))
    df = df.withColumns({lt: clean_bound(F.col(low)), ht: clean_bound(F.col(high))})
    df = df.withColumns({
        ln_: _int_bound(F.coalesce(F.col(lt), F.col(ht))),
        hn: _int_bound(F.coalesce(F.col(ht), F.col(lt))),
        f"{out}_wild": _wild_bound(F.col(lt)) & _wild_bound(F.col(ht)),
    })
    wild, lo_n, hi_n = F.col(f"{out}_wild"), F.col(ln_), F.col(hn)
    ok = lo_n.isNotNull() & hi_n.isNotNull() & (lo_n <= hi_n)
    df = df.withColumns({
        f"{out}_port": F.when(wild, F.lit("any"))
        .when(ok & (lo_n == hi_n), lo_n.cast("string"))
        .when(ok, F.concat(lo_n.cast("string"), F.lit("-"), hi_n.cast("string"))),
        f"{out}_lo": F.when(wild, F.lit(0)).when(ok, lo_n),
        f"{out}_hi": F.when(wild, F.lit(MAX_PORT)).when(ok, hi_n),
        f"{out}_valid": wild | ok,
    })
    df = df.drop(lt, ht, ln_, hn, f"{out}_wild")
    return fence(df, [f"{out}_{n}" for n in ("port", "lo", "hi", "valid")])


def normalize_port_pair(low: Column, high: Column) -> Column:
    """Struct(port, lo, hi, valid) from two raw port bounds.

    Both bounds missing, ``0``, ``65535`` or ``any`` give ``any`` (0-65535).
    Otherwise a missing bound copies the other; both must be integers 0-65535
    with low <= high.  Equal bounds give ``p``, unequal ``lo-hi``.  Anything
    else is invalid, with NULL port and bounds.
    """
    return _port_pair(clean_bound(low), clean_bound(high))


def _port_pair(lo_t: Column, hi_t: Column) -> Column:
    wild = _wild_bound(lo_t) & _wild_bound(hi_t)
    lo_n = _int_bound(F.coalesce(lo_t, hi_t))
    hi_n = _int_bound(F.coalesce(hi_t, lo_t))
    ok = lo_n.isNotNull() & hi_n.isNotNull() & (lo_n <= hi_n)
    port = (
        F.when(wild, F.lit("any"))
        .when(ok & (lo_n == hi_n), lo_n.cast("string"))
        .when(ok, F.concat(lo_n.cast("string"), F.lit("-"), hi_n.cast("string")))
    )
    return F.struct(
        port.alias("port"),
        F.when(wild, F.lit(0)).when(ok, lo_n).alias("lo"),
        F.when(wild, F.lit(MAX_PORT)).when(ok, hi_n).alias("hi"),
        (wild | ok).alias("valid"),
    )


def protocol_name(c: Column) -> Column:
    """Upper-cased protocol with the numbers 6 and 17 read as TCP and UDP."""
    t = F.upper(clean_cell(c))
    out = t
    for num, name in PROTOCOL_NUMBERS.items():
        out = F.when(t == num, F.lit(name)).otherwise(out)
    return out


def qualify(protocol: Column, port: Column) -> Column:
    """``PROTOCOL:port``; a wildcard port stays ``any`` whatever the protocol."""
    return F.when(port == "any", F.lit("any")).otherwise(F.concat_ws(":", protocol, port))


def literal_port_value(protocol: Column, port: Column) -> Column:
    """Qualified value of an inline port literal: ``TCP:p``, ``UDP:p`` or ``n:p``."""
    proto = protocol_name(protocol)
    return F.concat_ws(":", proto, clean_cell(port))


def port_object_value(protocol: Column, port: Column) -> Column:
    """Qualified value of a port object; ICMP objects without a port give ``ICMP``."""
    proto = protocol_name(protocol)
    p = clean_cell(port)
    return F.when(p.isNull(), proto).otherwise(F.concat_ws(":", proto, p))


def split_qualified(c: Column) -> Column:
    """Struct(protocol, lo, hi) of a value like ``TCP:80``, ``UDP:1-9`` or ``any``.

    ``any`` and ``X:any`` give bounds 0 and 65535; an unparsable port gives NULL
    bounds, and so does a protocol that has no ports (``ICMP``).
    """
    has_colon = c.contains(":")
    proto = F.substring_index(c, ":", 1)
    p = F.when(c == "any", F.lit("any")).when(has_colon, F.substring_index(c, ":", -1))
    first = F.substring_index(p, "-", 1)
    last = F.substring_index(p, "-", -1)
    n_dash = F.size(F.split(p, "-")) - 1
    lo_n = F.when(first.rlike(r"^[0-9]{1,5}$"), first.try_cast("int"))
    hi_n = F.when(last.rlike(r"^[0-9]{1,5}$"), last.try_cast("int"))
    ok = (n_dash <= 1) & lo_n.isNotNull() & hi_n.isNotNull()
    wild = F.lower(p) == "any"
    return F.struct(
        proto.alias("protocol"),
        F.when(wild, F.lit(0)).when(ok, lo_n).alias("lo"),
        F.when(wild, F.lit(MAX_PORT)).when(ok, hi_n).alias("hi"),
    )


def is_qualified_port(c: Column) -> Column:
    """True for text shaped like ``X:port`` (``TCP:80``, ``17:53``, ``TCP:1-9``)."""
    return c.rlike(r"^[A-Za-z0-9]+:([0-9]+(-[0-9]+)?|any)$")
