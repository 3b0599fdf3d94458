"""Best-fit packing of documents into training sequences, keeping related documents in separate sequences."""

import math
from collections import Counter
from collections.abc import Hashable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from roadtoll.llm.arrays import list_sums, pair_hash
from roadtoll.llm.bpe import Lexicon
from roadtoll.llm.tasks import OutputSchema, select_id_and_text, map_slices
from roadtoll.llm.texts import Texts
from roadtoll.session import get_shuffle_partitions
from roadtoll.sources.scratch import materialize_and_clean_shuffle

_PIECE_COLUMNS = ["doc_id", "source", "cluster_id", "piece_start", "n_tokens"]
_PLACEMENT_SCHEMA = "doc_id long, source string, cluster_id long, piece_start long, n_tokens long, bin_id long, bin_offset long"
_BINS_PER_GROUP = 1 << 32


def measure_documents(docs: DataFrame) -> DataFrame:
    """Build the input for `pack_documents`, counting words as tokens and clustering by lowercased word sequence."""

    def measure_batch(batch: pa.RecordBatch) -> list:
        words = Texts.from_arrow(batch["text"]).lower().words()
        positions = np.arange(len(words)) - words.offsets[words.owners]
        cluster_ids = list_sums(pair_hash(words.hashes(), positions), words.offsets)
        return [
            batch["doc_id"],
            batch["source"],
            cluster_ids.view(np.int64),
            words.counts,
        ]

    input_df = select_id_and_text(docs, col("source").cast("string"))
    return map_slices(
        input_df,
        measure_batch,
        "doc_id long, source string, cluster_id long, n_tokens long",
    )


def pack_documents(
    doc_sizes_df: DataFrame, capacity: int = 1024, *, pieces_per_group: int = 8192
) -> DataFrame:
    """Pack documents into bins of `capacity` tokens, with at most one piece per source and per cluster in each bin.

    Only documents longer than a bin are split, into full-size pieces plus a remainder. Pieces are hash-partitioned into
    groups of about `pieces_per_group`, which spreads large sources and clusters evenly. Within a group, pieces from the
    most frequent source are placed first, since each needs its own bin anyway. The rest follow by descending length.
    A null source or cluster never conflicts, so null sources disable the source constraint.

    Args:
        doc_sizes_df: `doc_id`, `source`, `cluster_id` and `n_tokens`. Every row is packed, regardless of its id.

    Returns:
        One row per piece: `doc_id`, `source`, `cluster_id`, `piece_start` within the document, the piece's `n_tokens`,
        `bin_id` and `bin_offset`. A document with a zero or null token count yields one empty piece with no bin.
    """
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0)).alias("n_tokens")
    label_cols = (
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("cluster_id").cast("long"),
    )
    piece_starts = sequence(
        lit(0), greatest(col("n_tokens") - 1, lit(0)), lit(capacity)
    )
    pieces_df = doc_sizes_df.select(*label_cols, n_tokens).withColumn(
        "piece_start", explode(piece_starts)
    )
    pieces_df = pieces_df.withColumn(
        "n_tokens", least(col("n_tokens") - col("piece_start"), lit(capacity))
    )
    pieces_df = materialize_and_clean_shuffle(pieces_df.select(*_PIECE_COLUMNS))
    n_groups = max(math.ceil(pieces_df.count() / pieces_per_group), 1)
    output = OutputSchema(doc_sizes_df.sparkSession, _PLACEMENT_SCHEMA)

    def pack_group(group: pa.Table) -> pa.Table:
        group = _sort_for_packing(group)
        sizes = group["n_tokens"].to_numpy()
        bins = Bins(capacity)
        conflicts = build_conflict_bitmaps(
            group["source"].to_pylist(), group["cluster_id"].to_pylist()
        )
        placements = np.array(
            [
                bins.place(size, bits) if size else (0, 0)
                for size, bits in zip(sizes.tolist(), conflicts)
            ]
        )
        placements[:, 0] += group["group"][0].as_py() * _BINS_PER_GROUP
        placement_cols = [
            pa.array(column, mask=sizes == 0)
            for column in np.ascontiguousarray(placements.T)
        ]
        return output.table([*group.select(_PIECE_COLUMNS).columns, *placement_cols])

    grouped_df = pieces_df.withColumn("group", pmod(F.hash(*_PIECE_COLUMNS), n_groups))
    n_tasks = min(n_groups, get_shuffle_partitions(doc_sizes_df.sparkSession))
    return (
        grouped_df.repartitionById(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(pack_group, output.schema)
    )


def pack_token_ids(encoded_df: DataFrame, capacity: int = 1024, **options) -> DataFrame:
    """Assemble unpadded training sequences using the placements from `pack_documents`.

    Args:
        encoded_df: `doc_id`, `source`, `cluster_id` and `ids`. Every row with tokens is packed, regardless of `doc_id`.

    Returns:
        One row per bin: `bin_id`, the token `ids`, and `doc_ids` and `offsets` with one entry per piece.
    """
    df = encoded_df.select("doc_id", "source", "cluster_id", "ids").filter(
        F.size("ids") > 0
    )
    df = materialize_and_clean_shuffle(
        df.withColumns(
            {"row": monotonically_increasing_id(), "n_tokens": F.size("ids")}
        )
    )
    packed_df = pack_documents(
        df.selectExpr("row AS doc_id", "source", "cluster_id", "n_tokens"),
        capacity,
        **options,
    )
    placements_df = packed_df.selectExpr(
        "doc_id AS row", "piece_start", "bin_id", "bin_offset"
    )

    piece_starts = sequence(lit(0), col("n_tokens") - 1, lit(capacity))
    token_slices = transform(
        piece_starts, lambda start: struct(start, F.slice("ids", start + 1, capacity))
    )
    pieces_df = df.select(
        "row", "doc_id", inline(token_slices).alias("piece_start", "ids")
    )
    sorted_pieces = sort_array(
        collect_list(struct("bin_offset", "doc_id", "ids"))
    ).alias("pieces")
    bins_df = (
        pieces_df.join(placements_df, ["row", "piece_start"])
        .groupBy("bin_id")
        .agg(sorted_pieces)
    )
    return bins_df.selectExpr(
        "bin_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.bin_offset AS offsets",
    )


def pack_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    capacity: int = 1024,
    *,
    cluster: str | None = None,
    mix_sources: bool = True,
) -> DataFrame:
    """Encode texts with `lexicon` and pack them with `pack_token_ids`. Every row is packed, regardless of its id.

    Null and empty texts have no tokens and do not appear in any sequence.

    Args:
        docs: `doc_id`, `text` and `source`.
        cluster: numeric cluster column, such as the near-duplicate `component_id`. Defaults to a hash of the text.
        mix_sources: allow at most one piece per source in each bin. Disable this for a corpus with few sources, where
            it would leave bins mostly empty.
    """
    cluster_id = col(cluster).cast("long") if cluster else xxhash64("text")
    source = (col("source") if mix_sources else lit(None)).cast("string")
    labelled_df = select_id_and_text(
        docs, source.alias("source"), cluster_id.alias("cluster_id")
    )
    return pack_token_ids(
        lexicon.encode(labelled_df, keep=["source", "cluster_id"]), capacity
    )


def _sort_for_packing(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("n_tokens", "descending"),
            *((column, "ascending") for column in _PIECE_COLUMNS[:4]),
        ]
    )
    sources = pieces["source"].to_pylist()
    counts = Counter(source for source in sources if source is not None)
    top_source = max(counts, key=counts.get, default=None)
    return pieces.take(
        np.argsort([source != top_source for source in sources], kind="stable")
    )


def build_conflict_bitmaps(*label_cols: Sequence[Hashable]) -> list[int]:
    """Return one bitmap per piece, with a bit set for each label it shares with another piece."""
    bitmaps, n_bits = [0] * len(label_cols[0]), 0
    for labels in label_cols:
        shared_labels = [
            label
            for label, count in Counter(labels).items()
            if count > 1 and label is not None
        ]
        label_to_bit = {
            label: 1 << index for index, label in enumerate(shared_labels, n_bits)
        }
        bitmaps = [
            bitmap | label_to_bit.get(label, 0)
            for bitmap, label in zip(bitmaps, labels)
        ]
        n_bits += len(shared_labels)
    return bitmaps


class Bins:
    """Bins indexed by free space, each storing the union of its pieces' conflict bitmaps."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._count = 0
        self._with_room: dict[int, dict[int, int]] = {}
        # Bit `r` is set while any bin has free space `r`, so a bit shift finds the next larger size.
        self._rooms = 0
        # Conflict bits known to be set in all bins with the same free space. Lets a dominant source skip them at once.
        self._common: dict[int, int] = {}

    def place(self, size: int, conflicts: int) -> tuple[int, int]:
        """Place a piece in the best-fitting conflict-free bin, or open a new one. Return the bin id and offset."""
        free_space = size
        while candidate_bits := self._rooms >> free_space:
            free_space += (candidate_bits & -candidate_bits).bit_length() - 1
            if (
                not self._common[free_space] & conflicts
                and (bin_id := self._compatible(free_space, conflicts)) is not None
            ):
                self._file(
                    bin_id,
                    free_space - size,
                    self._take(bin_id, free_space) | conflicts,
                )
                return bin_id, self._capacity - free_space
            free_space += 1
        self._file(self._count, self._capacity - size, conflicts)
        self._count += 1
        return self._count - 1, 0

    def _compatible(self, free_space: int, conflicts: int) -> int | None:
        common_bits = -1
        for bin_id, bitmap in self._with_room[free_space].items():
            if not bitmap & conflicts:
                return bin_id
            common_bits &= bitmap
        self._common[free_space] = common_bits
        return None

    def _take(self, bin_id: int, free_space: int) -> int:
        bitmap = self._with_room[free_space].pop(bin_id)
        if not self._with_room[free_space]:
            del self._with_room[free_space], self._common[free_space]
            self._rooms ^= 1 << free_space
        return bitmap

    def _file(self, bin_id: int, free_space: int, bitmap: int) -> None:
        self._with_room.setdefault(free_space, {})[bin_id] = bitmap
        self._common[free_space] = self._common.get(free_space, -1) & bitmap
        self._rooms |= 1 << free_space
