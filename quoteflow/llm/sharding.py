"""Even shards that keep linked documents together, by balanced label propagation.

Documents with the same link value, such as copies of one text, form a community that stays
together.  Communities that share a key, such as a passage, are neighbours.  They start on
shards picked by hash.  Large communities of linked documents are placed first, from the
largest on, each on one shard; only one that fits on no shard is divided, over as few as can
be.  In each round every other community moves to the shard where most of it lies, as far as
that shard has room; those refused ask for their next best one in the following round.  Further
rounds then move communities towards their neighbours, within the same room, so that fewer
links are cut.  At last every shard gets its exact number of documents: surplus ones,
unlinked first, move to the shards with places left.

Rounds work on counts per community and shard, and on counts per key and shard, never on pairs of
documents, so a key that a third of all documents hold costs no more than others.  Everything
runs on DataFrame operations.

Defined cases: a missing text links with empty ones; a missing link value links nothing and has
no neighbours; missing keys count for nothing; rows that repeat or lack a ``doc_id`` are placed
each; with fewer documents than shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from quoteflow.llm.common import staged

SHARDS = 8
ROUNDS = 3
#: Rounds that move communities towards their neighbours; every second one goes to lower shards.
NEIGHBOUR_ROUNDS = 6
#: Parts in which the communities that want to move from one shard to another are admitted.
MOVE_PARTS = 64
#: Groups of communities in a shard; where a shard overflows, one of them is cut.  Communities
#: larger than such a group are placed one by one.
BUCKETS = 256
#: Documents per task when places are numbered.
TASK_ROWS = 50_000


def fitted(sizes: list[int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """``(group, begin, end, shard)`` for groups of these sizes, largest first; ``room`` is used up.

    A group goes where it leaves the least room.  One that fits nowhere fills the emptiest
    shards until the rest fits.
    """
    pieces = []
    for group in sorted(range(len(sizes)), key=lambda g: -sizes[g]):
        begin = 0
        while begin < sizes[group]:
            left = sizes[group] - begin
            fits = [s for s, free in enumerate(room) if free >= left]
            shard = min(fits, key=lambda s: room[s]) if fits else max(range(len(room)), key=lambda s: room[s])
            end = begin + min(left, room[shard])
            pieces.append((group, begin, end, shard))
            room[shard] -= end - begin
            begin = end
    return pieces


def propagated(communities: DataFrame, room: list[int], shards: int, rounds: int) -> DataFrame:
    """``link, n, shard`` after moving communities (``link, shard, n``) together.

    Each asks for the shard where most of it lies.  Those that find no room there ask for
    their next best shard with room in the following round.  Any left after the last round
    go where most room is.  ``room`` is used up.
    """
    lies = communities.groupBy("link").agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("lies"), F.sum("n").alias("n"))
    choices = F.sort_array(F.transform(F.array(*map(F.lit, range(shards))), lambda s: F.struct(
        F.coalesce(F.try_element_at("lies", s), F.lit(0)).alias("n"), F.xxhash64("link", s).alias("tie"),
        s.alias("shard"))), asc=False)["shard"]
    bucket = F.pmod(F.xxhash64("link", F.lit("round")), F.lit(BUCKETS)).cast("int")
    state = staged(lies.select("link", "n", choices.alias("choices"), bucket.alias("bucket"),
                               F.lit(None).cast("int").alias("shard")), "shard-wishes")
    for _ in range(rounds):
        has_room = [s for s, free in enumerate(room) if free > 0]
        asked = state.withColumn("choices", F.filter("choices", lambda s: s.isin(has_room))).withColumn(
            "wish", F.when(F.col("shard").isNull(), F.get("choices", F.lit(0))))
        # At most shards * BUCKETS rows; a bucket of communities is admitted whole or not at all.
        wishes = asked.where("wish is not null").groupBy("wish", "bucket").agg(F.sum("n").alias("n")).collect()
        admitted = []
        for wish, part, n in sorted(wishes, key=lambda row: (-row["n"], row["wish"], row["bucket"])):
            if n <= room[wish]:
                room[wish] -= n
                admitted.append(wish * BUCKETS + part)
        goes = (F.col("wish") * BUCKETS + F.col("bucket")).isin(admitted)
        state = staged(asked.select("link", "n", F.array_remove("choices", F.coalesce("wish", F.lit(-1))).alias("choices"),
                                    "bucket", F.when(goes, F.col("wish")).otherwise(F.col("shard")).alias("shard")),
                       "shard-wishes")
        if len(admitted) == len(wishes):
            break
    rest = state.where("shard is null").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    last = [0] * BUCKETS
    for part, n in sorted(rest, key=lambda row: (-row["n"], row["bucket"])):
        last[part] = max(range(shards), key=lambda s: room[s])
        room[last[part]] -= n
    return state.select("link", "n", F.coalesce("shard", F.get(F.array(*map(F.lit, last)), F.col("bucket"))).alias("shard"))


def line_keys(text: Column, least_chars: int = 40) -> Column:
    """Keys of a text's lines, without those too short to tell that texts belong together."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) >= least_chars)
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def shared_keys(rows: DataFrame) -> DataFrame:
    """The link table: ``link, key`` for every key in ``rows`` (``link, keys``) that several communities hold."""
    held = rows.where("link is not null").select("link", F.explode("keys").alias("key")).where("key is not null").distinct()
    shared = held.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    return held.join(shared, "key", "left_semi").select("link", "key")


def drawn_to_neighbours(homes: DataFrame, links: DataFrame, room: list[int], shards: int, rounds: int) -> DataFrame:
    """``link, n, shard`` after moving communities towards the shards of those they share keys with.

    ``homes`` has ``link, n, shard, moves``; a link that does not move may have several rows.
    Every key pulls with the same force, split by where its other documents lie.  A community
    asks for the shard that pulls most, and goes if there is room.  Moves go to higher shards
    in one round and to lower ones in the next, so neighbours never just change places.
    ``room`` is kept up to date.
    """
    every = range(shards)
    fixed = homes.where("not moves")
    state = staged(homes.where("moves").join(links, "link", "left_semi").select("link", "n", "shard"), "neighbour-shards")
    idle = 0
    for turn in range(rounds):
        lying = links.join(state.withColumn("moves", F.lit(True)).unionByName(fixed), "link")
        here = [F.when(F.col("shard") == s, F.col("n")).otherwise(0) for s in every]
        tally = lying.groupBy("key").agg(*(F.sum(n).alias(f"on{s}") for s, n in zip(every, here)), F.sum("n").alias("total"))
        # In millionths, as sums of whole numbers do not depend on their order.
        pulls = lying.where("moves").join(tally, "key").groupBy("link", "n", "shard").agg(*(
            F.sum(F.floor(1_000_000 * (F.col(f"on{s}") - n) / (F.col("total") - F.col("n")))).alias(f"pull{s}")
            for s, n in zip(every, here)))
        pull = F.array(*(F.col(f"pull{s}") for s in every))
        best = F.array_max(F.array(*(F.struct(
            F.col(f"pull{s}").alias("pull"), (F.col("shard") == s).alias("stays"), F.xxhash64("link", F.lit(s)).alias("tie"),
            F.lit(s).alias("shard")) for s in every)))
        onward = best["shard"] > F.col("shard") if turn % 2 == 0 else best["shard"] < F.col("shard")
        asked = staged(pulls.select(
            "link", "n", "shard", F.when(onward, best["shard"]).alias("wish"), (best["pull"] - F.get(pull, F.col("shard"))).alias("gain"),
            F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(MOVE_PARTS)).cast("int").alias("part")), "neighbour-wishes")
        # At most shards * shards * MOVE_PARTS rows; those that gain most per document go first.
        wishes = asked.where("wish is not null").groupBy("shard", "wish", "part").agg(
            F.sum("n").alias("n"), F.sum("gain").alias("gain")).collect()
        admitted = []
        for home, wish, part, n, _ in sorted(wishes, key=lambda row: (-row["gain"] / row["n"], *row[:3])):
            if n <= room[wish]:
                room[wish] -= n
                room[home] += n
                admitted.append((home * shards + wish) * MOVE_PARTS + part)
        goes = ((F.col("shard") * shards + F.col("wish")) * MOVE_PARTS + F.col("part")).isin(admitted)
        state = asked.select("link", "n", F.when(goes, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        idle = 0 if admitted else idle + 1
        if idle == 2:
            break
    moved = state.select("link", F.col("shard").alias("drawn"))
    return homes.where("moves").join(moved, "link", "left").select(
        "link", "n", F.coalesce("drawn", "shard").alias("shard"))


def balanced_shards(docs: DataFrame, link: Column, shards: int = SHARDS, rounds: int = ROUNDS,
                    neighbours: str | None = None, neighbour_rounds: int = NEIGHBOUR_ROUNDS) -> DataFrame:
    """All columns of ``docs`` with ``shard`` (from 0) and ``slot``, its place there, from 0 without gaps.

    Counts differ by one document at most.  ``docs`` needs ``doc_id``; carry few columns.
    ``neighbours`` names an array column with the keys that link a document to others; it is
    left out of the result.
    """
    keys = F.array().cast("array<long>") if neighbours is None else docs[neighbours]
    placed = docs.select(F.struct(*(docs[c] for c in docs.columns if c != neighbours)).alias("document"),
                         docs["doc_id"].alias("id"), link.alias("link"), keys.alias("keys"),
                         F.monotonically_increasing_id().alias("row"))
    # The row's own number spreads rows that repeat or lack an id.
    stored = staged(placed.withColumn("start", F.pmod(F.xxhash64("id", "row"), F.lit(shards)).cast("int")).withColumn(
        "bucket", F.pmod(F.xxhash64("id", "row", F.lit("bucket")), F.lit(BUCKETS)).cast("int")), "shard-rows")
    rows = stored.drop("keys")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    slices = 1 + total // (BUCKETS * TASK_ROWS)
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("id", "row", F.lit("slice")), F.lit(slices)).cast("int"))

    # Values with more documents than a bucket holds are few: below shards * BUCKETS.
    most = max(1, total // (shards * BUCKETS))
    large = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("n")).where(
        F.col("n") > most).orderBy("link").collect()
    room = list(quota)
    pieces = docs.sparkSession.createDataFrame(
        [(large[group]["link"], begin, end, shard) for group, begin, end, shard in fitted([r["n"] for r in large], room)],
        StructType([rows.schema["link"], *_parse_datatype_string("begin long, end long, shard int").fields]))
    groups = F.broadcast(pieces.select("link").distinct())
    settled = _numbered(rows.join(groups, "link", "left_semi"), ["link"], ["bucket", "slice"]).join(
        F.broadcast(pieces), "link").where("number >= begin and number < end")

    others = rows.join(groups, "link", "left_anti")
    counts = others.where("link is not null").groupBy("link", F.col("start").alias("shard")).agg(F.count("*").alias("n"))
    communities = counts.withColumn("size", F.sum("n").over(Window.partitionBy("link")))
    if neighbours is None:
        homes = propagated(communities.where("size > 1").drop("size"), room, shards, rounds)
    else:
        # Spread over files evenly, whatever share of the rows one key has.
        links = staged(shared_keys(stored).repartition("link", "key"), "shard-links")
        near = links.select("link", F.lit(True).alias("near")).distinct()
        communities = communities.join(near, "link", "left").where("size > 1 or near").select("link", "shard", "n")
        homes = staged(propagated(communities, room, shards, rounds).withColumn("moves", F.lit(True)), "shard-homes").union(
            pieces.select("link", F.expr("end - begin"), "shard", F.lit(False)))
        homes = drawn_to_neighbours(homes, links, room, shards, neighbour_rounds)
    homes = staged(homes.select("link", "shard", F.col("n").alias("members")), "shard-homes")
    alone = F.col("shard").isNull()
    together = F.pmod(F.xxhash64("link"), F.lit(BUCKETS)).cast("int")
    moved = others.join(homes, "link", "left").select(
        "document", "id", F.coalesce("shard", "start").alias("shard"),
        F.when(alone, 3).when(F.col("members") == 1, 2).otherwise(1).alias("rank"),
        F.when(alone, F.col("bucket")).otherwise(together).alias("bucket"), "slice")
    return _settled(staged(settled.select("document", "id", "shard", F.lit(0).alias("rank"), "bucket", "slice").union(moved),
                           "shard-choices"), quota)


def _numbered(rows: DataFrame, group: list[str], parts: list[str]) -> DataFrame:
    """``rows`` with their ``number`` in the group, from 0, by parts small enough for one task each."""
    key = [*group, *parts]
    before = Window.partitionBy(*group).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*key).agg(F.count("*").alias("n")).select(
        *key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_part = F.row_number().over(Window.partitionBy(*key).orderBy("id")) - 1
    return rows.withColumn("in_part", in_part).join(offsets, key).withColumn(
        "number", F.col("offset") + F.col("in_part")).drop("offset", "in_part")


def _settled(rows: DataFrame, quota: list[int]) -> DataFrame:
    """Number the documents of each shard, and move those beyond its quota to free places.

    Those of the highest ``rank`` move first.  Communities lie in buckets, so those that must
    move do so together, but for one bucket.
    """
    loads = {row["shard"]: row["n"] for row in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}

    # Surplus documents are numbered across shards, and so are free places; equal numbers meet.
    surplus, free, first, places = 0, 0, [], []
    for shard, most in enumerate(quota):
        load = loads.get(shard, 0)
        first.append(surplus)
        surplus += max(0, load - most)
        if load < most:
            places.append((free, shard, load))
            free += most - load
    numbered = _numbered(rows, ["shard"], ["rank", "bucket", "slice"]).withColumnRenamed("number", "slot")
    over = F.col("slot") - F.get(F.array(*map(F.lit, quota)), F.col("shard"))
    number = F.get(F.array(*map(F.lit, first)), F.col("shard")) + over
    shard, slot = F.col("shard"), F.col("slot")
    for begin, to, load in places:
        # Later places overwrite earlier ones for the numbers that reach them.
        reached = (over >= 0) & (number >= begin)
        shard, slot = F.when(reached, F.lit(to)).otherwise(shard), F.when(reached, number - begin + load).otherwise(slot)
    return numbered.select("document.*", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
