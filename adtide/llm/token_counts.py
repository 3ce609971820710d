"""Token counts per document without keeping token ids.

Texts fall into pre-tokens that the tokenizer encodes on their own (see ``pieces``).
The pieces of every distinct pre-token are counted once for the whole corpus. A
document's count is the sum over its pre-tokens of frequency times pieces.

The most frequent pre-tokens are in nearly every document. Their piece counts, at most
``FREQUENT`` of them with at most ``FREQUENT_CHARS`` characters, go to every task, which
adds them up on the spot. All others reach their documents by a join.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.common import flat, map_batches
from adtide.llm.pieces import piece_model, segments
from adtide.session import materialize

FREQUENT = 200_000
FREQUENT_CHARS = 40


def pre_token_counts(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``(token, n, pieces)``: each distinct pre-token of the corpus, how often it occurs and its number of pieces."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            seen.update(segments(text or ""))
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                          names=["token", "n"])

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = piece_model(model_path).library_ids(batch.column(0).to_pylist())
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(len, ids), pa.int64())], names=["token", "n", "pieces"])

    distinct = map_batches(docs.select(text_col), count, "token string, n long", 10_000).groupBy("token").agg(F.sum("n").alias("n"))
    return map_batches(distinct, encode, "token string, n long, pieces long")


def _most_frequent(counted: DataFrame) -> dict[str, int]:
    """The pieces of pre-tokens above a frequency that at most ``FREQUENT`` of them reach."""
    short = counted.where(F.length("token") <= FREQUENT_CHARS).withColumn("level", F.floor(20 * F.log("n")))
    lowest, reached = None, 0
    for level, tokens in short.groupBy("level").count().orderBy(F.desc("level")).collect():
        reached += tokens
        if reached > FREQUENT:
            break
        lowest = level
    if lowest is None:
        return {}
    return {r.token: r.pieces for r in short.where(F.col("level") >= lowest).select("token", "pieces").collect()}


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row, without begin or end tokens.

    Null and empty texts have no tokens. Repeated rows each get their own count.
    """
    counted = materialize(pre_token_counts(docs, model_path, text_col), "pre-tokens")
    frequent = docs.sparkSession.sparkContext.broadcast(_most_frequent(counted))

    def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces, tokens, times, counts, ends = frequent.value, [], [], [], []
        for text in batch.column(3).to_pylist():
            total, start = 0, len(tokens)
            for token, n in Counter(segments(text or "")).items():
                known = pieces.get(token)
                if known is None:
                    tokens.append(token)
                    times.append(n)
                else:
                    total += n * known
            # One more row, without a token, holds the document's id and size and the sum over the frequent ones.
            ends.append(len(tokens))
            tokens.append(None)
            times.append(total)
            counts.append(len(tokens) - start)
        own = np.full(len(tokens), -1)
        own[ends] = np.arange(len(ends))
        own = pa.array(own, mask=own < 0)
        return pa.RecordBatch.from_arrays(
            [flat(counts, batch.column(0)), batch.column(1).take(own), batch.column(2).take(own), pa.array(tokens, pa.string()),
             pa.array(times, pa.int64())], names=["row", "doc_id", "n_bytes", "token", "n"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    parts = map_batches(source, look_up, "row long, doc_id long, n_bytes long, token string, n long")
    # Rows without a token find no partner; a key from their row number spreads them over all tasks.
    parts = parts.withColumn("key", F.when(F.col("token").isNull(), F.col("row")).otherwise(F.lit(0)))
    rare = counted.select("token", "pieces", F.lit(0).cast("long").alias("key"))
    return parts.join(rare, ["key", "token"], "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
        F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens")).drop("row")
