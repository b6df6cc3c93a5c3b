"""URL filtering with rules indexed by their rarest literal token.

Every rule is a regular expression with literal tokens that a matching URL must contain, in
one set for each way to word it. The rule is filed, for each wording, under the token that the
fewest rules share. A URL's own tokens fetch its
candidate rules from that index, and only those run their expression. The index is a constant
of the plan: URLs are judged where they are read, in native expressions, without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ENTRY = "struct<token:string,name:string,block:boolean,size:int,pattern:string>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in the lower-cased host followed by the path. Every match holds all
    tokens (runs of a-z and 0-9) of one of the ``wordings``, each written as words. ``name`` is that
    of a listed host rule; pattern rules have none. Longer names win over shorter ones."""

    pattern: str
    wordings: tuple[str, ...]
    block: bool = True
    name: str | None = None


def host_rule(action: str, place: str) -> Rule:
    """``block`` or ``allow`` a host with its subdomains below a path, such as ``example.com/de/``."""
    host, slash, path = place.partition("/")
    return Rule(rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                (" ".join(re.findall("[a-z0-9]+", host)),), action == "block", place)


LISTED = tuple(host_rule(*r) for r in (
    ("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")))

# Words that no wanted host holds, as they stand between other signs.
UNWANTED = """casino poker betting slots roulette jackpot viagra cialis pills adult porn xxx sex escort escorts webcams spam
    warez torrents keygen doubleclick adserver popunder clickbait""".split()

# Unwanted hosts and paths: pattern, and what its matches must hold.
PATTERNS = tuple(Rule(rf"^[^/]*\b{word}\b", (word,)) for word in UNWANTED) + tuple(Rule(p, t) for p, t in (
    (r"^[^/]*\bonline-pharmacy\b", ("online pharmacy",)),
    (r"^[^/]*\blink-farm\b", ("link farm",)),
    (r"^(?:[^/]*\.)?ads?[.-]", ("ad", "ads")),
    (r"^[^/]*\btrack(?:er|ing)?-?pixel\b", ("trackpixel", "trackerpixel", "trackingpixel", "pixel")),
    (r"^[^/]*\bpayday-loans?\b", ("payday loan", "payday loans")),
    (r"^[^/]*\breplica-watch(?:es)?\b", ("replica watch", "replica watches")),
    (r"/wp-login\.php$", ("wp login php",)),
    (r"/cgi-bin/", ("cgi bin",)),
    (r"\.(?:exe|scr|apk)$", ("exe", "scr", "apk")),
))


def _index(rules: tuple[Rule, ...]) -> tuple[Column, int]:
    """Buckets of rules by the CRC of their rarest token, as a constant."""
    entries = [(r, wording.split()) for r in rules for wording in r.wordings]
    spread = Counter(t for _, tokens in entries for t in tokens)
    size = 1 << max(1, 2 * len(entries) - 1).bit_length()
    buckets: list[list[Column]] = [[] for _ in range(size)]
    for r, tokens in entries:
        token = min(tokens, key=lambda t: (spread[t], -len(t), t))
        buckets[zlib.crc32(token.encode()) % size].append(F.struct(
            F.lit(token).alias("token"), F.lit(r.name).cast("string").alias("name"), F.lit(r.block).alias("block"),
            F.lit(len(r.name or "")).alias("size"), F.lit(r.pattern).alias("pattern")))
    return F.array(*(F.array(*b).cast(f"array<{_ENTRY}>") for b in buckets)), size


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = LISTED + PATTERNS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (``page_id, url``).

    The host is what follows the first ``://``, with A-Z lower-cased; both parts are empty for
    a null url or one without ``://``. The longest listed rule that fits decides and is named;
    without one (``rule`` null) a url is blocked when a pattern rule matches, else allowed.
    Repeated rows are judged each; further columns are ignored; an empty table gives no rows.
    """
    index, size = _index(rules)
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    split = pages.select("page_id", F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER).alias("host"),
                         F.regexp_extract(url, parts, 2).alias("path"))
    place = F.concat("host", F.translate("path", _UPPER, _LOWER))

    def candidates(token: Column) -> Column:
        bucket = F.get(index, F.pmod(F.crc32(F.encode(token, "UTF-8")), F.lit(size)).cast("int"))
        return F.filter(bucket, lambda r: r["token"] == token)

    fits = F.filter(F.flatten(F.transform(F.array_distinct(F.split(place, "[^a-z0-9]+")), candidates)),
                    lambda r: F.regexp_like(F.when(r["name"].isNull(), place).otherwise(F.concat("host", "path")), r["pattern"]))
    listed = F.array_max(F.transform(F.filter("fits", lambda r: r["name"].isNotNull()),
                                     lambda r: F.struct(r["size"], r["name"], r["block"])))
    judged = split.withColumn("fits", fits).withColumn("listed", listed)
    blocked = F.coalesce(F.col("listed")["block"], F.exists("fits", lambda r: r["block"]))
    return judged.select("page_id", "host", "path", F.col("listed")["name"].alias("rule"),
                         F.when(blocked, "block").otherwise("allow").alias("verdict"))
