"""Packing of documents into training sequences of a fixed length, without mixing what should stay apart."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.llm.common import text_or_empty

#: Text that one task packs; a small part of its bins stays half empty, so a share packs as well as the whole.
SHARE_CHARS = 4 << 20


def source_lanes(sizes: list[int], sources: list, capacity: int) -> list:
    """The pieces' sources, each divided into lanes if it has more pieces than full bins could take one by one.

    A source that holds half of the text must stand in a bin several times, or
    the bins stay half empty. It gets twice as many lanes as it must place pieces
    in an average bin, so that best fit has a choice.
    """
    full_bins = max(1, -(-sum(sizes) // capacity))
    lanes = {source: 1 if n <= full_bins else -(-2 * n // full_bins) for source, n in Counter(sources).items()}
    named, turn = [None] * len(sizes), Counter()
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        named[i] = sources[i], turn[sources[i]] % lanes[sources[i]]
        turn[sources[i]] += 1
    return named


def pack_pieces(sizes: list[int], sources: list, clusters: list, capacity: int, near: list | None = None) -> list[int]:
    """A bin number for each piece, by best fit in decreasing size.

    Bins stand in the order of their room. For each piece, the search starts at
    the tightest bin that holds it and goes on to the next until neither the
    piece's source nor its duplicate cluster is in the bin's bitmaps; where no
    bin is left, a new one opens. ``near`` names a second cluster for each piece,
    or None.
    """
    source_bit = {source: 1 << i for i, source in enumerate(dict.fromkeys(sources))}
    labels = [*enumerate(clusters), *((i, (name,)) for i, name in enumerate(near or []) if name is not None)]
    times = Counter(label for _, label in labels)
    cluster_bit = {label: 1 << i for i, label in enumerate(label for label, n in times.items() if n > 1)}
    own_clusters = [0] * len(sizes)
    for i, label in labels:
        own_clusters[i] |= cluster_bit.get(label, 0)
    rooms: list[tuple[int, int]] = []
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source, cluster = source_bit[sources[i]], own_clusters[i]
        at = bisect_left(rooms, (sizes[i], -1))
        while at < len(rooms) and (source_bits[rooms[at][1]] & source or cluster_bits[rooms[at][1]] & cluster):
            at += 1
        if at < len(rooms):
            room, bin_no = rooms.pop(at)
        else:
            room, bin_no = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        source_bits[bin_no] |= source
        cluster_bits[bin_no] |= cluster
        chosen[i] = bin_no
        if room > sizes[i]:
            insort(rooms, (room - sizes[i], bin_no))
    return chosen


def pack_documents(docs: DataFrame, capacity: int = 8192, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", clusters: DataFrame | None = None, fill: bool = False) -> DataFrame:
    """One row per bin: ``bin_id``, ``n_chars``, ``doc_ids``, ``pieces`` and ``texts``, all in the same order.

    A bin holds up to ``capacity`` characters, at most one piece of each source
    and one of each group of equal pieces. A longer text is cut into pieces of
    ``capacity`` characters, numbered from 0, so no text is lost. Pieces are
    dealt by a hash into shares of bounded size, each packed by one task, so
    that neither a large source nor a long text gathers in one.

    With ``fill``, a source with more pieces than full bins may stand in a bin as
    often as its share of the pieces asks for; else one large source would leave
    most bins half empty.

    ``clusters`` names in its first two columns an id and the group of copies
    that it belongs to; a bin then holds at most one piece of each group.

    Null and empty texts have nothing to pack and are left out. Null sources and
    null ids count as a value of their own; repeated rows are packed as often as
    they occur, never into one bin.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{source_col}`").cast("string").alias("source"),
                       text.alias("text"), F.char_length(text).alias("size")).where("size > 0")
    total = rows.agg(F.sum("size")).first()[0] or 0
    if clusters is None:
        rows = rows.withColumn("near", F.lit(None).cast("string"))
    else:
        # A repeated id must not multiply its rows.
        groups = clusters.toDF("doc_id", "near", *clusters.columns[2:]).groupBy("doc_id").agg(F.min("near").cast("string").alias("near"))
        rows = rows.join(groups, "doc_id", "left")
    pieces = rows.select("doc_id", "source", "near", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.expr(f"int((size - 1) div {capacity})")),
        lambda k: F.substring("text", k * capacity + 1, F.lit(capacity)))).alias("piece", "text"))
    shares = 1 + total // SHARE_CHARS
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "source", F.octet_length("text")), F.lit(shares)))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "text"], kind="stable")
        sizes = rows["text"].str.len()
        sources = rows["source"].astype(object).where(rows["source"].notna(), None)
        kept_apart = source_lanes(sizes.tolist(), sources.tolist(), capacity) if fill else sources.tolist()
        bins = pack_pieces(sizes.tolist(), kept_apart, rows["text"].tolist(), capacity,
                           rows["near"].astype(object).where(rows["near"].notna(), None).tolist())
        ids = rows["doc_id"].astype("Int64").astype(object).where(rows["doc_id"].notna(), None)
        out = pd.DataFrame({"bin_id": bins, "n_chars": sizes.to_numpy(), "doc_ids": ids.to_numpy(), "pieces": rows["piece"].to_numpy(),
                            "texts": rows["text"].to_numpy()}).groupby("bin_id", as_index=False).agg(
            {"n_chars": "sum", "doc_ids": list, "pieces": list, "texts": list})
        share = int(rows["share"].iloc[0])
        return out.assign(bin_id=[f"{share}-{bin_no}" for bin_no in out["bin_id"]])

    return dealt.groupBy("share").applyInPandas(
        packed, "bin_id string, n_chars long, doc_ids array<long>, pieces array<int>, texts array<string>")
