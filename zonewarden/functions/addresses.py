"""Address parsing and containment as Spark column expressions.

IPv4 text is parsed once into numeric bounds (``lo``, ``hi`` as ``long``) and a
prefix length, so that containment is integer comparison and route lookups can
be equi-joins on a prefix key (see :func:`prefix_key`).  IPv6 text, which does
not fit a ``long``, is parsed into eight 16-bit groups and written back in its
canonical compressed form, also with built-in expressions only, so the whole
parse stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewarden.functions.fence import fence
from zonewarden.functions.text import clean_cell

# One decimal octet 0-255 written without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"
# Prefix length written as decimal digits, checked for 0-32 separately.
_LEN_RE = r"^[0-9]{1,2}$"
FULL32 = 0xFFFFFFFF
ADDRESS_FIELDS = ("value", "valid", "kind", "lo", "hi", "len")


def ipv4_to_long(c: Column) -> Column:
    """Numeric value of dotted IPv4 text already known to match ``IPV4_RE``."""
    parts = F.split(c, r"\.")
    total = F.lit(0).cast("long")
    for i, shift in enumerate((24, 16, 8, 0)):
        total = total + F.get(parts, i).try_cast("long") * F.lit(1 << shift).cast("long")
    return total


def long_to_ipv4(c: Column) -> Column:
    """Dotted text of a numeric IPv4 address."""
    octets = [
        (F.floor(c / F.lit(1 << shift)) % 256).cast("long").cast("string")
        for shift in (24, 16, 8, 0)
    ]
    return F.concat_ws(".", *octets)


def pow2(n: Column) -> Column:
    """2**n as a long, for 0 <= n <= 32."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int"))


def block_lo(addr: Column, length: Column) -> Column:
    """First address of the /length block holding ``addr``."""
    size = pow2(F.lit(32) - length)
    return addr - (addr % size)


def block_hi(addr: Column, length: Column) -> Column:
    """Last address of the /length block holding ``addr``."""
    return block_lo(addr, length) + pow2(F.lit(32) - length) - F.lit(1)


def prefix_key(lo: Column, length: Column) -> Column:
    """The top ``length`` bits of ``lo``: equal keys at one length mean nesting."""
    return F.call_function("shiftright", lo, (F.lit(32) - length).cast("int"))


def mask_to_len(mask_text: Column) -> Column:
    """Prefix length of a dotted netmask, or NULL when not a contiguous mask."""
    m = ipv4_to_long(mask_text)
    inv = F.lit(FULL32).cast("long") - m
    # A contiguous mask's complement is 2**k - 1, so adding one clears it.
    ok = mask_text.rlike(IPV4_RE) & ((inv.bitwiseAND(inv + F.lit(1))) == 0)
    return F.when(ok, F.bit_count(m).cast("int"))


_HEXTET_RE = r"^[0-9A-Fa-f]{1,4}$"


def with_ipv6(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the canonical IPv6 address or network of ``text``, NULL when invalid.

    ``text`` is a trimmed cell; built-in expressions only, over a few
    projections so each intermediate is computed once per row.  Accepted:
    ``addr[%scope][/len]`` with up to eight groups of one to four hex digits,
    at most one ``::`` standing for at least one zero group, and optionally a
    dotted IPv4 address as the last group.  A network (``/len`` below 128,
    no host bits set, no scope) keeps its length; anything else gives the
    bare address without scope.
    """
    p = f"__{out}_"
    t = F.col(text)
    head = F.substring_index(t, "/", 1)
    len_txt = F.substring_index(t, "/", -1)
    a = F.substring_index(head, "%", 1)
    last = F.substring_index(a, ":", -1)
    v4 = ipv4_to_long(last)
    df = df.withColumns({
        p + "len": F.when(~t.contains("/"), F.lit(128)).when(
            (F.size(F.split(t, "/")) == 2) & len_txt.rlike(r"^[0-9]{1,3}$") & (len_txt.try_cast("int") <= 128),
            len_txt.try_cast("int"),
        ),
        p + "scope": F.when(head.contains("%"), F.substring_index(head, "%", -1)),
        p + "pre_ok": ~head.contains("%") | (
            (F.size(F.split(head, "%")) == 2) & (F.substring_index(head, "%", -1) != "")
        ),
        p + "a": F.when(
            last.contains("."),
            F.when(last.rlike(IPV4_RE), F.concat(
                F.left(a, F.length(a) - F.length(last)),
                F.lower(F.hex(F.floor(v4 / 65536))), F.lit(":"), F.lower(F.hex(v4 % 65536)),
            )),
        ).otherwise(a),
    })
    a6 = F.col(p + "a")
    n_dc = F.size(F.split(a6, "::")) - 1
    left, right = F.substring_index(a6, "::", 1), F.substring_index(a6, "::", -1)
    empty = F.array().cast("array<string>")
    gl = F.when(left == "", empty).otherwise(F.split(left, ":"))
    gr = F.when(right == "", empty).otherwise(F.split(right, ":"))
    missing = F.lit(8) - F.size(gl) - F.size(gr)
    df = df.withColumns({
        p + "groups": F.when(n_dc == 0, F.split(a6, ":")).when(
            (n_dc == 1) & (missing >= 1), F.concat(gl, F.array_repeat(F.lit("0"), missing), gr)
        ),
    })
    groups = F.col(p + "groups")
    ok = (
        F.col(p + "pre_ok") & F.col(p + "len").isNotNull() & a6.isNotNull() & ~a6.contains(":::")
        & groups.isNotNull()
        & (F.size(groups) == 8) & F.forall(groups, lambda g: g.rlike(_HEXTET_RE))
    )
    df = df.withColumn(p + "nums", F.when(F.coalesce(ok, F.lit(False)),
                                          F.transform(groups, lambda g: F.conv(g, 16, 10).cast("int"))))
    nums, ln = F.col(p + "nums"), F.col(p + "len")

    def host_part(i: Column) -> Column:
        keep = F.least(F.greatest(ln - i * 16, F.lit(0)), F.lit(16))
        return F.get(nums, i).bitwiseAND(F.call_function("shiftleft", F.lit(1), (F.lit(16) - keep).cast("int")) - 1)

    # RFC 5952 text: lower-case hex groups; the longest run of two or more
    # zero groups (the first on a tie) becomes "::", found by searching the
    # zero flags for runs of length 8 down to 2; IPv4-mapped keeps a dotted tail.
    df = df.withColumns({
        p + "hex": F.transform(nums, lambda n: F.lower(F.hex(n))),
        p + "flags": F.concat_ws("", F.transform(nums, lambda n: F.when(n == 0, F.lit("0")).otherwise(F.lit("1")))),
        p + "net": (ln < 128) & ~F.exists(F.sequence(F.lit(0), F.lit(7)), lambda i: host_part(i) != 0)
        & F.col(p + "scope").isNull(),
        p + "mapped": (F.slice(nums, 1, 5) == F.array(*[F.lit(0)] * 5)) & (F.get(nums, 5) == 0xFFFF),
    })
    flags = F.col(p + "flags")
    best = None
    for run in range(8, 1, -1):
        at = F.instr(flags, "0" * run) > 0
        best = F.when(at, F.lit(run)) if best is None else best.when(at, F.lit(run))
    df = df.withColumn(p + "best", best)
    df = df.withColumn(p + "pos", F.expr(f"instr(`{p}flags`, repeat('0', `{p}best`))"))
    hexs, bl, pos = F.col(p + "hex"), F.col(p + "best"), F.col(p + "pos")
    compressed = F.concat(
        F.array_join(F.slice(hexs, F.lit(1), pos - 1), ":"),
        F.lit("::"),
        F.array_join(F.slice(hexs, pos + bl, F.lit(9) - pos - bl), ":"),
    )
    text_out = (
        F.when(F.col(p + "mapped"),
               F.concat(F.lit("::ffff:"), long_to_ipv4(F.get(nums, 6).cast("long") * 65536 + F.get(nums, 7))))
        .when(bl.isNull(), F.array_join(hexs, ":"))
        .otherwise(compressed)
    )
    df = df.withColumn(out, F.when(nums.isNotNull(), F.when(
        F.col(p + "net"), F.concat(text_out, F.lit("/"), ln.cast("string"))
    ).otherwise(text_out)))
    return df.drop(*[p + n for n in ("len", "scope", "pre_ok", "a", "groups", "nums", "hex", "flags", "net",
                                     "mapped", "best", "pos")])



_IP = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_SHAPE_HOST = rf"^{_IP}$"
_SHAPE_LEN = rf"^{_IP}/[0-9]{{1,2}}$"
_SHAPE_MASK = rf"^{_IP}/{_IP}$"


def _dotted_value(parts: Column, first: int) -> Column:
    total = None
    for i, shift in enumerate((24, 16, 8, 0)):
        term = F.get(parts, first + i).try_cast("long") * F.lit(1 << shift)
        total = term if total is None else total + term
    return total


def with_address(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add columns ``{out}_value`` ... ``{out}_len``: the parsed address of ``raw``.

    Fields: ``value`` (canonical text or NULL), ``valid``, ``kind`` (``any``,
    ``host``, ``net``, ``host6``, ``net6`` or NULL), ``lo``/``hi`` (IPv4 block
    bounds) and ``len`` (IPv4 prefix length).

    Rules: surrounding whitespace removed; ``any`` in any case is the wildcard;
    IPv4 is four octets without leading zeros, optionally ``/len`` (0-32) or a
    contiguous dotted mask.  A ``/32`` or a prefix with host bits set gives the
    bare host; otherwise ``a.b.c.d/len``.  IPv6 gives its compressed form.

    The text is split once and classified by three shape patterns, over a few
    projections so that each intermediate is computed once per row.  The IPv6
    helper runs last: filters on the result then stay above it instead of
    being inlined into the scan, which keeps generated code small.
    """
    p = f"__{out}_"
    t, parts, shape, addr, ln, lo, k4 = (p + n for n in ("t", "parts", "shape", "addr", "len", "lo", "k4"))
    df = df.withColumn(t, clean_cell(F.col(raw)))
    tc = F.col(t)
    df = df.withColumns({
        parts: F.split(tc, r"[./]"),
        shape: F.when(tc.rlike(_SHAPE_HOST), F.lit(1))
        .when(tc.rlike(_SHAPE_LEN), F.lit(2))
        .when(tc.rlike(_SHAPE_MASK), F.lit(3)),
    })
    sh, pa = F.col(shape), F.col(parts)
    mask = _dotted_value(pa, 4)
    inv = F.lit(FULL32) - mask
    digits_len = F.get(pa, 4).try_cast("int")
    df = df.withColumns({
        addr: F.when(sh.isNotNull(), _dotted_value(pa, 0)),
        ln: F.when(sh == 1, F.lit(32))
        .when(sh == 2, F.when(digits_len <= 32, digits_len))
        .when(sh == 3, F.when(inv.bitwiseAND(inv + F.lit(1)) == 0, F.bit_count(mask).cast("int"))),
    })
    size = pow2(F.lit(32) - F.col(ln))
    df = df.withColumn(lo, F.col(addr) - F.col(addr) % size)
    ok4 = F.col(ln).isNotNull()
    df = df.withColumn(
        k4,
        F.when(F.lower(tc) == "any", F.lit("any"))
        .when(ok4 & ((F.col(ln) == 32) | (F.col(addr) != F.col(lo))), F.lit("host"))
        .when(ok4, F.lit("net")),
    )
    k = F.col(k4)
    a_txt = F.substring_index(tc, "/", 1)
    v4 = k.isin("host", "net")
    df = df.withColumns({
        p + "value4": F.when(k == "any", F.lit("any"))
        .when(k == "host", a_txt)
        .when(k == "net", F.concat(a_txt, F.lit("/"), F.col(ln).cast("string"))),
        f"{out}_lo": F.when(k == "host", F.col(addr)).when(v4, F.col(lo)),
        f"{out}_hi": F.when(k == "host", F.col(addr)).when(v4, F.col(lo) + size - F.lit(1)),
        f"{out}_len": F.when(k == "host", F.lit(32)).when(v4, F.col(ln)),
    })
    df = with_ipv6(df.withColumn(p + "v6in", F.when(k.isNull() & tc.contains(":"), tc)), p + "v6in", p + "v6")
    v6 = F.col(p + "v6")
    kind = F.coalesce(k, F.when(v6.contains("/"), F.lit("net6")).when(v6.isNotNull(), F.lit("host6")))
    df = df.withColumns({
        f"{out}_value": F.coalesce(F.col(p + "value4"), v6),
        f"{out}_valid": kind.isNotNull(),
        f"{out}_kind": kind,
    })
    df = df.drop(t, parts, shape, addr, ln, lo, k4, p + "value4", p + "v6", p + "v6in")
    return fence(df, [f"{out}_{n}" for n in ADDRESS_FIELDS])


def is_address_value(c: Column) -> Column:
    """True when a text is 'any', an IPv4 host or network, or IPv6 text with ':'.

    Used to decide whether an unknown rule member name is a literal value that
    resolves to itself.  IPv6 is recognised by shape only here.
    """
    t = c
    a = F.substring_index(t, "/", 1)
    s = F.substring_index(t, "/", -1)
    v4 = a.rlike(IPV4_RE) & (
        ~t.contains("/")
        | (s.rlike(_LEN_RE) & (s.try_cast("int") <= 32))
        | (s.rlike(IPV4_RE) & mask_to_len(s).isNotNull())
    )
    v6 = t.rlike(r"^[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*(/[0-9]{1,3})?$") & t.contains(":")
    return v4 | v6


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it.

    Inside functions over lists Spark computes an expression anew wherever it stands.
    """
    return F.get(F.transform(F.array(value), use), 0)


def v4_bounds_of_text(c: Column) -> Column:
    """Struct(lo, hi, len, address) of an IPv4 host or network text; NULL fields otherwise.

    Used for rule members, which may be a host, a canonical network, a network
    with host bits, or anything else (ranges, names, IPv6), which get NULL.
    ``address`` is the one written before the length.
    """
    a = F.substring_index(c, "/", 1)
    s = F.substring_index(c, "/", -1)
    length = (
        F.when(~c.contains("/"), F.lit(32))
        .when(s.rlike(_LEN_RE) & (s.try_cast("int") <= 32), s.try_cast("int"))
        .when(s.rlike(IPV4_RE), mask_to_len(s))
    )
    octets = F.transform(F.split(a, r"\."), lambda octet: octet.try_cast("long"))
    parsed = F.when(a.rlike(IPV4_RE), F.struct(octets.alias("octets"), length.alias("len")))
    numbered = lambda p: F.struct(_number(p["octets"]).alias("address"), p["len"].alias("len"))
    return computed_once(parsed, lambda p: computed_once(numbered(p), lambda n: F.struct(
        block_lo(n["address"], n["len"]).alias("lo"),
        block_hi(n["address"], n["len"]).alias("hi"),
        n["len"].alias("len"),
        F.when(n["len"].isNotNull(), n["address"]).alias("address"),
    )))


def _number(octets: Column) -> Column:
    """Numeric value of the four octets of an address."""
    return sum((F.get(octets, i) * F.lit(1 << shift).cast("long") for i, shift in enumerate((24, 16, 8))), F.get(octets, 3))
