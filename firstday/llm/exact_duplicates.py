"""Exact deduplication with an extendible hash index (Fagin et al. 1979), using only DataFrame operations.

The index is two Parquet tables in shared scratch storage. The directory maps the leading bits of a text's hash key
to a bucket; it doubles whenever a bucket overflows, and only overflowing buckets split. The entries table has one
row per distinct text, written by the task that owns the bucket's key range. Texts with the same key are chained
and compared byte for byte, so a hash collision can never merge different texts.

Only texts with a repeated key are stored or shuffled. Duplicates are aggregated map-side before every shuffle by key,
and Spark splits skewed partitions in the one join back to their entries, so a huge group never lands in one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.llm.corpus import filter_by_verdicts, select_texts
from firstday.llm.words import ascii_lower
from firstday.session import get_shuffle_partitions
from firstday.sources.workspace import (
    Scratch,
    prepare_lookup,
    broadcast_if_small,
    materialize,
)

KEY_BITS = 62
BUCKET_CAPACITY = 1024


@dataclass(frozen=True)
class Directory:
    """A hash directory of 2 ** depth `(slot, local_depth, bucket)` rows. A bucket's id is its first slot."""

    slots: DataFrame
    depth: int
    key_bits: int

    @classmethod
    def grow(
        cls, keys: DataFrame, capacity: int, key_bits: int, scratch: Scratch
    ) -> "Directory":
        """Build the smallest directory that could hold the distinct keys, then double it until no bucket overflows."""
        depth = (max(keys.count() - 1, 0) // capacity).bit_length()
        slots = keys.sparkSession.range(1 << depth).selectExpr(
            "id AS slot", f"{depth} AS local_depth"
        )
        while True:
            slot_counts = keys.groupBy(
                F.shiftright("key", key_bits - depth).alias("slot")
            ).count()
            overflowing_slots = materialize(slot_counts.filter(f"count > {capacity}"))
            if overflowing_slots.isEmpty():
                break
            slots = slots.join(overflowing_slots, "slot", "left").selectExpr(
                "explode(array(2 * slot, 2 * slot + 1)) AS slot",
                "local_depth + nvl2(count, 1, 0) AS local_depth",
            )
            depth += 1
        bucket_expr = f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth) AS bucket"
        return cls(scratch.store(slots.selectExpr("*", bucket_expr)), depth, key_bits)

    def route(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` for each `key` and repartition by bucket range, with the partition id in `owner`."""
        n_partitions = get_shuffle_partitions(df.sparkSession)
        with_slot = df.withColumn(
            "slot", F.shiftright("key", self.key_bits - self.depth)
        )
        with_bucket = with_slot.join(
            broadcast_if_small(self.slots.select("slot", "bucket")), "slot"
        ).drop("slot")
        partition_id = F.expr(
            f"CAST(shiftright(bucket * {n_partitions}, {self.depth}) AS INT)"
        )
        return with_bucket.withColumn("owner", partition_id).repartitionById(
            n_partitions, "owner"
        )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    capacity: int = BUCKET_CAPACITY,
    key_bits: int = KEY_BITS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the row with the largest `doc_id` per group as `kept`.

    For each row, returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the normalized text),
    `text_hash`, and its index entry's `bucket` and `chain_position`. `capacity` is the maximum keys per bucket.

    Null text is treated as empty, and null ids sort lowest. Duplicate rows are all counted and returned,
    but exactly one row per group is marked `kept`. Empty input produces an empty result.
    """
    if capacity < 1 or not 1 <= key_bits <= KEY_BITS:
        raise ValueError(
            f"capacity must be positive, and key_bits between 1 and {KEY_BITS}"
        )
    scratch = scratch or Scratch(docs.sparkSession)
    keyed_docs = (
        select_texts(docs)
        .selectExpr("doc_id", "text_hash", f"{ascii_lower('text')} AS body")
        .withColumn("key", F.shiftrightunsigned(F.xxhash64("body"), 64 - key_bits))
    )
    first_row_expr = (
        "first(struct(doc_id, text_hash, unhex(sha2(body, 256)) AS digest)) AS sole"
    )
    keys = scratch.store(
        keyed_docs.groupBy("key").agg(
            F.count("*").alias("n_rows"), F.expr(first_row_expr)
        )
    )
    repeated_keys = prepare_lookup(keys.filter("n_rows > 1").select("key"))
    candidates = keyed_docs.join(repeated_keys, "key", "left_semi").withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    candidates = scratch.store(candidates)
    entries = scratch.store(
        _build_bucket_entries(
            keys, candidates, Directory.grow(keys, capacity, key_bits, scratch)
        )
    )

    singletons = entries.filter("body IS NULL").withColumns(
        {"doc_id": F.col("keep_id"), "kept": F.lit(True)}
    )
    matched_candidates = candidates.join(entries.drop("text_hash"), ["key", "body"])
    verdicts = singletons.unionByName(
        matched_candidates.withColumn("kept", F.expr("row_no = keep_row")).drop(
            "row_no"
        )
    )
    digest_expr = "lower(hex(digest)) AS text_sha256"
    return verdicts.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        digest_expr,
        "text_hash",
        "bucket",
        "chain_position",
    )


def _build_bucket_entries(
    keys: DataFrame, candidates: DataFrame, directory: Directory
) -> DataFrame:
    """Build one index entry per distinct text, in bucket order. Rows with a unique key need no `body`."""
    singleton_entries = keys.filter("n_rows = 1").selectExpr(
        "key",
        "sole.digest",
        "sole.doc_id AS keep_id",
        "n_rows AS group_size",
        "sole.text_hash",
    )
    candidate_entries = (
        candidates.groupBy("key", "body")
        .agg(
            F.expr("max(struct(doc_id, row_no)) AS keeper"),
            F.count("*").alias("group_size"),
        )
        .selectExpr(
            "*",
            "unhex(sha2(body, 256)) AS digest",
            "keeper.doc_id AS keep_id",
            "keeper.row_no AS keep_row",
        )
        .drop("keeper")
    )
    partitioned_entries = directory.route(
        singleton_entries.unionByName(candidate_entries, allowMissingColumns=True)
    )
    chain_position_expr = "row_number() OVER (PARTITION BY owner, bucket, key ORDER BY body) - 1 AS chain_position"
    return partitioned_entries.selectExpr("*", chain_position_expr).drop("owner")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group found by `find_exact_duplicates`, preserving all columns."""
    with Scratch(docs.sparkSession) as scratch:
        return filter_by_verdicts(docs, find_exact_duplicates(docs, scratch=scratch))
