"""Rule-set cleanup: collapse, merge, rename and select rules for deletion.

Collapsing merges a policy's rules per zone pair and action into at most two
rules (wildcard rules apart).  Like aggregation of requests, a collapsed rule
stands for the cross product of its lists, so it can admit flows that no
single original rule admitted, and coverage checks prove only that nothing
was lost, not that nothing was gained or that interleaved ALLOW and DENY
rules keep their first-match behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewarden.functions.text import clean_cell
from zonewarden.operators.objects import free_numbers

VALUE_DIMS = ("src", "dst", "ports")
ZONE_DIMS = ("src_zones", "dst_zones")


def filter_rules_by_name(rules: DataFrame, text: str, mode: str = "prefix", col: str = "policy_name") -> DataFrame:
    """Rules whose name starts with (``prefix``) or contains (``contains``) ``text``.

    The comparison is literal and case-sensitive; empty text selects all.
    """
    if not text:
        return rules
    c = F.col(col)
    if mode == "prefix":
        return rules.where(c.startswith(text))
    if mode == "contains":
        return rules.where(c.contains(text))
    raise ValueError(f"mode must be 'prefix' or 'contains', not {mode!r}")


def filter_rules_by_zone(rules: DataFrame, zones: list[str]) -> DataFrame:
    """Rules whose source or destination zones hold a wanted zone or ``any``."""
    wanted = F.array(*[F.lit(z) for z in [*zones, "any"]])
    return rules.where(F.arrays_overlap("src_zones", wanted) | F.arrays_overlap("dst_zones", wanted))


def collapse_rules(rules: DataFrame, comment: str | None = None) -> DataFrame:
    """Merge rules per ``(device, policy, src_zones, dst_zones, action, has_any)``.

    ``rules`` are canonical rules with ``action``.  ``has_any`` is true when
    src, dst or ports holds ``any``; such rules merge apart from the specific
    ones, so a pair yields at most two rules per action.  Lists are merged in
    long form (one row per distinct member) before collecting, so a large zone
    pair is deduplicated across many tasks rather than in one.
    """
    has_any = F.array_contains("src", "any") | F.array_contains("dst", "any") | F.array_contains("ports", "any")
    keys = ["device", "policy", "src_zones", "dst_zones", "action", "has_any"]
    r = rules.withColumn("has_any", has_any)
    counts = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rules"))
    merged = None
    for d in VALUE_DIMS:
        m = (
            r.select(*keys, F.explode(d).alias("v"))
            .distinct()
            .groupBy(*keys)
            .agg(F.array_sort(F.collect_list("v")).alias(d))
        )
        merged = m if merged is None else merged.join(m, keys, "full")
    out = counts.join(merged, keys, "left")
    empty = F.array().cast("array<string>")
    return out.select(
        *keys,
        *[F.coalesce(d, empty).alias(d) for d in VALUE_DIMS],
        "n_rules",
        F.lit(comment).cast("string").alias("comment"),
    )


def collapse_gain(selected: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Rules before and after collapse per ``(device, policy)``; worthwhile if fewer."""
    before = selected.groupBy("device", "policy").agg(F.count(F.lit(1)).alias("before"))
    after = collapsed.groupBy("device", "policy").agg(F.count(F.lit(1)).alias("after"))
    out = before.join(after, ["device", "policy"], "left").withColumn("after", F.coalesce("after", F.lit(0)))
    return out.select(
        "device", "policy", "before", "after",
        (F.col("before") - F.col("after")).alias("gain"),
        (F.col("after") < F.col("before")).alias("worthwhile"),
    )


def rules_by_comment_age(flat: DataFrame, cutoff) -> DataFrame:
    """``deletable`` when the latest comment date is before ``cutoff``.

    Rules without a usable comment date are never deletable.
    """
    cut = F.to_date(F.lit(str(cutoff)))
    return flat.select(
        "device", "position", "latest_comment",
        F.coalesce(F.col("latest_comment") < cut, F.lit(False)).alias("deletable"),
    )


# DuckDB SQL stating the result of read_hit_counts, written independently as a check.
TYPED_HIT_COUNTS_SQL = r"""
SELECT report_row, device, policy, rule_name,
       CASE WHEN regexp_full_match(h, '[0-9]{1,18}') THEN CAST(h AS BIGINT) END AS hit_count,
       try_strptime(nullif(nullif(regexp_replace(last_hit, '^\s+|\s+$', '', 'g'), ''), 'nan'),
                    '%Y-%m-%d %H:%M:%S') AS last_hit
FROM (SELECT *, replace(regexp_replace(hit_count, '^\s+|\s+$', '', 'g'), ',', '') AS h FROM hit_counts)
"""

# DuckDB SQL stating the result of zero_hit_rules.
ZERO_HIT_RULES_SQL = r"""
SELECT r.device, r.position, r.name AS policy_name
FROM access_rules r
WHERE EXISTS (
  SELECT 1 FROM hit_counts h
  WHERE h.device = r.device AND h.policy = r.policy AND h.rule_name = r.name
    AND regexp_full_match(replace(regexp_replace(h.hit_count, '^\s+|\s+$', '', 'g'), ',', ''), '0+')
)
"""


def read_hit_counts(hits: DataFrame) -> DataFrame:
    """Typed hit-count report: counts as numbers, last hits as timestamps.

    Thousands separators are removed; ``-``, empty or other text gives NULL.
    """
    t = F.regexp_replace(clean_cell(F.col("hit_count")), ",", "")
    count = F.when(t.rlike(r"^[0-9]{1,18}$"), t.try_cast("long"))
    last = F.try_to_timestamp(clean_cell(F.col("last_hit")), F.lit("yyyy-MM-dd HH:mm:ss"))
    return hits.select("report_row", "device", "policy", "rule_name", count.alias("hit_count"), last.alias("last_hit"))


def zero_hit_rules(flat: DataFrame, typed_hits: DataFrame) -> DataFrame:
    """Rules whose exact name has a report row with hit count 0 in their policy.

    Rules missing from the report, or with only NULL or positive counts, are
    not returned.  Every rule sharing a matching name is returned.
    """
    zero = typed_hits.where(F.col("hit_count") == 0).select(
        "device", "policy", F.col("rule_name").alias("policy_name")
    ).distinct()
    return flat.join(zero, ["device", "policy", "policy_name"], "left_semi")


# DuckDB SQL stating the result of suffix_duplicate_names.
SUFFIXED_NAMES_SQL = r"""
SELECT device, position, name,
       CASE WHEN count(*) OVER (PARTITION BY device, policy, name) > 1
            THEN name || '_' || CAST(row_number() OVER (PARTITION BY device, policy, name ORDER BY position) AS VARCHAR)
            ELSE name END AS new_name
FROM access_rules
"""

# DuckDB SQL stating the result of filter_rules_by_name with its default text 'DC' in prefix mode.
RULES_NAMED_DC_SQL = r"""
SELECT device, position, name AS policy_name FROM access_rules WHERE starts_with(name, 'DC')
"""

# DuckDB SQL stating the result of rules_by_comment_age with its default cut-off 2023-04-12.
RULES_BY_COMMENT_AGE_SQL = r"""
SELECT device, position, latest_comment,
       coalesce(latest_comment < DATE '2023-04-12', false) AS deletable
FROM (
  SELECT device, position,
         list_max(list_transform(coalesce(commentHistoryList, []),
                  lambda h: TRY_CAST(try_strptime(split_part(h.date, 'T', 1), '%Y-%m-%d') AS DATE))) AS latest_comment
  FROM access_rules
)
"""


def stale_rules(flat: DataFrame, usage: DataFrame, typed_hits: DataFrame, cutoff) -> DataFrame:
    """Rules with no sign of use since ``cutoff``: candidates for deletion review.

    A rule is stale when no logged connection event names it on or after
    ``cutoff`` (``usage`` from event_rule_usage: per device and rule name) and
    no hit-count report row of its policy shows a positive count last hit on
    or after ``cutoff`` (or with no last-hit time).  Both sides are
    aggregated per rule name before joining, so a heavily used rule costs one
    row.  Returns ``device, position, policy, policy_name, last_seen,
    last_hit``.
    """
    cut = F.to_timestamp(F.lit(str(cutoff)))
    seen = usage.select("device", "policy_name", "last_seen")
    live_hits = typed_hits.where(
        (F.col("hit_count") > 0) & (F.col("last_hit").isNull() | (F.col("last_hit") >= cut))
    ).select("device", "policy", F.col("rule_name").alias("policy_name")).distinct()
    last_hit = typed_hits.groupBy("device", "policy", F.col("rule_name").alias("policy_name")).agg(
        F.max("last_hit").alias("last_hit")
    )
    out = (
        flat.select("device", "position", "policy", "policy_name")
        .join(seen, ["device", "policy_name"], "left")
        .where(F.col("last_seen").isNull() | (F.col("last_seen") < cut))
        .join(live_hits, ["device", "policy", "policy_name"], "left_anti")
        .join(last_hit, ["device", "policy", "policy_name"], "left")
    )
    return out.select("device", "position", "policy", "policy_name", "last_seen", "last_hit")


# DuckDB SQL stating the result of stale_rules with its default cut-off 2026-12-01.
STALE_RULES_SQL = r"""
WITH ev AS (
  SELECT DISTINCT event_id, device, first_packet,
         regexp_replace(access_control_rule, '^\s+|\s+$', '', 'g') AS rule
  FROM conn_events
), seen AS (
  SELECT device, rule, max(first_packet) AS last_seen FROM ev GROUP BY 1, 2
), hits AS (
  SELECT device, policy, rule_name,
         CASE WHEN regexp_full_match(replace(regexp_replace(hit_count, '^\s+|\s+$', '', 'g'), ',', ''), '[0-9]{1,18}')
              THEN CAST(replace(regexp_replace(hit_count, '^\s+|\s+$', '', 'g'), ',', '') AS BIGINT) END AS n,
         try_strptime(nullif(nullif(regexp_replace(last_hit, '^\s+|\s+$', '', 'g'), ''), 'nan'),
                      '%Y-%m-%d %H:%M:%S') AS last_hit
  FROM hit_counts
)
SELECT r.device, r.position, r.policy, r.name AS policy_name, s.last_seen,
       (SELECT max(h.last_hit) FROM hits h
        WHERE h.device = r.device AND h.policy = r.policy AND h.rule_name = r.name) AS last_hit
FROM access_rules r LEFT JOIN seen s ON s.device = r.device AND s.rule = r.name
WHERE (s.last_seen IS NULL OR s.last_seen < TIMESTAMP '2026-12-01 00:00:00')
  AND NOT EXISTS (
    SELECT 1 FROM hits h
    WHERE h.device = r.device AND h.policy = r.policy AND h.rule_name = r.name AND h.n > 0
      AND (h.last_hit IS NULL OR h.last_hit >= TIMESTAMP '2026-12-01 00:00:00'))
"""


def suffix_duplicate_names(flat: DataFrame) -> DataFrame:
    """Unique names per ``(device, policy)``: every holder of a repeated name gets ``_1``, ``_2``, ...

    Numbering follows position.  The window is per policy and name, so one
    task holds only the rules that share a name.
    """
    w_all = Window.partitionBy("device", "policy", "policy_name")
    w_ord = w_all.orderBy("position")
    n = F.count(F.lit(1)).over(w_all)
    k = F.row_number().over(w_ord)
    return flat.select(
        "device", "position", F.col("policy_name").alias("name"),
        F.when(n > 1, F.concat(F.col("policy_name"), F.lit("_"), k.cast("string")))
        .otherwise(F.col("policy_name"))
        .alias("new_name"),
    )


def unique_names(rules: DataFrame) -> DataFrame:
    """``device, position, new_name``: a name for each rule that no other rule of its device has.

    Holders of a repeated name get ``_n``, by position, with the smallest numbers
    that give no name already there.
    """
    key = ["device", "policy_name"]
    counted = rules.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("position")))
    repeated = rules.groupBy(*key).count().where("count > 1").select(*key)
    ends = rules.select("device", F.regexp_extract("policy_name", r"^(.*)_([0-9]+)$", 1).alias("policy_name"),
                        F.regexp_extract("policy_name", r"^(.*)_([0-9]+)$", 2).try_cast("int").alias("n")).where("n IS NOT NULL").distinct()
    numbered = free_numbers(counted.join(repeated, key, "left_semi"), ends.join(repeated, key, "left_semi"), key)
    names = numbered.select("device", "position", F.concat_ws("_", "policy_name", F.col("n").cast("string")).alias("numbered"))
    return rules.join(names, ["device", "position"], "left").select(
        "device", "position", F.coalesce("numbered", "policy_name").alias("new_name"))


def _encode_array(c: Column) -> Column:
    enc = F.transform(c, lambda x: F.concat(F.length(x).cast("string"), F.lit(":"), x))
    return F.concat(F.size(c).cast("string"), F.lit("["), F.array_join(enc, ""), F.lit("]"))


def _encode_text(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.length(c).cast("string"), F.lit(":"), c))


def fingerprint_rules(canonical: DataFrame) -> DataFrame:
    """64-hex SHA-256 of name, action, zones and resolved values per rule."""
    fields = [
        _encode_text(F.col("policy_name")),
        _encode_text(F.col("action")),
        *[_encode_array(F.col(c)) for c in (*ZONE_DIMS, *VALUE_DIMS)],
    ]
    return canonical.select("device", "position", F.sha2(F.concat(*fields), 256).alias("fingerprint"))


def union_policies(a: DataFrame, b: DataFrame, action: str, comment: str | None) -> DataFrame:
    """Union two policies, keeping the first rule per fingerprint.

    ``a`` and ``b`` are fingerprinted canonical rules of one device each (or
    of many devices, keyed by ``device``).  Only rules whose action equals
    ``action`` are kept; per ``(device, fingerprint)`` the rule from ``a``
    wins, then the lowest position.
    """
    both = a.withColumn("origin", F.lit("a")).unionByName(b.withColumn("origin", F.lit("b")))
    both = both.where(F.upper(F.col("action")) == action.upper())
    # The first rule per fingerprint is a min_by aggregate, which combines
    # partially before the shuffle, so many copies of one rule never meet in
    # one task.
    cols = ["origin", "position", "policy_name", *ZONE_DIMS, *VALUE_DIMS]
    kept = both.groupBy("device", "fingerprint").agg(
        F.min_by(F.struct(*cols), F.struct("origin", "position")).alias("k")
    )
    return kept.select(
        "device", "k.origin", "k.position", F.col("k.policy_name").alias("name"),
        *[F.col(f"k.{c}").alias(c) for c in (*ZONE_DIMS, *VALUE_DIMS)],
        F.lit(comment).cast("string").alias("comment"),
    )
