"""Judge URLs by a list of sites and paths, with a blocked Bloom filter before the exact join.

A rule names a host and the start of a path.  It fits its host and all subdomains wherever the
URL's path begins with the rule's; the longest fitting rule decides.  Rules and URLs are
brought to one canonical form, ``host`` in lower case followed by the path.

For each URL all forms that a rule could have are looked up in a blocked Bloom filter: 64-bit
blocks, in which every listed rule sets four bits.  The filter has a fixed greatest size, so it
can always be broadcast.  Only possible hits go on to an exact hash join with the rules, which
removes false positives.  Only DataFrame functions are used.

A null URL, or one without ``://``, has an empty host and path, and no rule fits it.  URLs that
no rule fits get the default verdict.  Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.sources.tables import read_table

#: Listed rules per 64-bit block, as long as the filter stays below its greatest size.
RULES_PER_BLOCK = 4
#: Greatest number of blocks (a broadcast of about 64 MB); beyond it more false hits pass.
MAX_BLOCKS = 1 << 22


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


#: The four bits that a form with this digest sets in its block.
_BITS = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(digest, {shift}) & 63 as int))" for shift in (0, 6, 12, 18))


def _hashed(forms: DataFrame, blocks: int) -> DataFrame:
    """Add the Bloom filter's block and bits of ``form``."""
    return (forms.withColumn("digest", F.xxhash64("form"))
            .withColumn("block", F.expr(f"shiftrightunsigned(digest, 24) % {blocks}"))
            .withColumn("bits", F.expr(_BITS)).drop("digest"))


def _forms(lengths: list[int], most_labels: int) -> Column:
    """All canonical forms that a rule fitting ``host`` and ``path`` could have.

    Rule paths can only have the given lengths, and rule hosts no more than ``most_labels`` parts.
    """
    known = ", ".join(map(str, lengths))
    return F.expr(f"""
        flatten(transform(sequence(1, least({most_labels}, length(host) - length(replace(host, '.', '')) + 1)), i ->
            transform(filter(array({known}), n -> n <= length(path)), n ->
                named_struct('form', concat(substring_index(host, '.', -i), left(path, n)), 'path_length', n))))""")


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``urls``, replacing columns of those names.

    ``rules`` has host, path and verdict.  Of two fitting rules of equal length the one with
    the longer path wins, and of equal rules the greater verdict (``block`` over ``allow``).
    """
    most_labels = rules.agg(F.max(F.size(F.split("host", "[.]")))).first()[0]
    rules = rules.select(F.concat(F.lower("host"), "path").alias("form"), F.length("path").alias("path_length"), "verdict")
    listed, lengths = rules.agg(F.count("*"), F.array_sort(F.collect_set("path_length"))).first()
    blocks = min(MAX_BLOCKS, listed // RULES_PER_BLOCK + 1)
    bloom = _hashed(rules.select("form"), blocks).groupBy("block").agg(F.bit_or("bits").alias("filled"))

    urls = urls.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")
    if not listed:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    tried = (urls.where("host <> ''").select("host", "path").distinct()
             .select("host", "path", F.inline(_forms(lengths, most_labels))))
    possible = (_hashed(tried, blocks).join(F.broadcast(bloom), "block").where("bits & filled = bits")
                .select("host", "path", "form", "path_length"))
    fitting = (possible.join(rules, ["form", "path_length"]).groupBy("host", "path")
               .agg(F.max(F.struct(F.length("form").alias("n"), "path_length", "form", "verdict")).alias("best"))
               .select("host", "path", F.col("best.form").alias("rule"), F.col("best.verdict").alias("verdict")))
    return urls.join(fitting, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


#: Sites and sections: what is blocked and what is allowed within it.
PAGE_RULES = "VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), " \
             "('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by :data:`PAGE_RULES`."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(f"SELECT * FROM {PAGE_RULES}")).select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                       'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages),
fits AS (
    SELECT page_id, max_by(r.host || r.path, length(r.host || r.path)) AS rule,
           max_by(verdict, length(r.host || r.path)) AS verdict
    FROM parts p JOIN (FROM ({PAGE_RULES.removesuffix(" AS rules(host, path, verdict)")}) AS rules(host, path, verdict)) r
      ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fits USING (page_id)
"""
