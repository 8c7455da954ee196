"""Byte-level BPE encoding and decoding, with long texts processed in overlapping chunks.

Long texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk starts at an arbitrary
character, so its first pre-tokens may be wrong. However, the split pattern has no lookbehind, so adjacent chunks agree
from their first shared boundary onward. That boundary becomes a split point, and the segments between split points
(the ``stretch`` column) are encoded in parallel. Adjacent chunks with no shared boundary, e.g. inside a very long
word, are merged into one segment.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    SLICE_BYTES,
    as_strings,
    concat_results,
    slice_by_budget,
    to_struct_array,
    make_text_udf,
)
from tallyworks.llm.corpus import DOCUMENT_KEY, document_key
from tallyworks.llm.vocabulary import SPLIT_PATTERN, Vocabulary

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# A chunk edge can split a contraction such as 'll, so boundaries within this many characters of it are unreliable.
_BOUNDARY_MARGIN = 3

# Larger slices contain a higher share of duplicate pre-tokens, which only need to be merged once.
_ENCODED_SLICE_BYTES = 4 << 20


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode each row, returning ``doc_id`` and ``token_ids``. The ids do not depend on the chunk size.

    No special tokens are added. Null and empty texts produce no ids, long texts are never truncated, duplicate rows
    are preserved, empty input gives an empty result, and other columns are ignored. Among pairs of equal rank, the
    leftmost is merged first.
    """
    if not _BOUNDARY_MARGIN < overlap_chars <= chunk_chars:
        raise ValueError(
            f"The overlap must be longer than {_BOUNDARY_MARGIN} characters and no longer than a chunk"
        )
    encode_udf = make_text_udf(vocabulary.encode, "array<int>", _ENCODED_SLICE_BYTES)
    needs_chunking = (
        F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_chars + overlap_chars
    )

    # Encode texts that fit in a single chunk directly to avoid a shuffle.
    short_docs_df = docs.filter(~needs_chunking).select(
        "doc_id", encode_udf("text").alias("token_ids")
    )
    long_docs_df = (
        _merge_chunks_at_boundaries(
            _chunk_documents(docs.filter(needs_chunking), chunk_chars, overlap_chars),
            chunk_chars,
        )
        .select(
            *DOCUMENT_KEY, "copies", "stretch_no", encode_udf("stretch").alias("ids")
        )
        .groupBy(*DOCUMENT_KEY, "copies")
        .agg(F.flatten(_collect_ordered("stretch_no", "ids")).alias("token_ids"))
        .select("doc_id", "token_ids", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return short_docs_df.unionByName(long_docs_df.select("doc_id", "token_ids"))


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated bytes. The result is binary because a partial sequence may end mid-character.

    A null or empty list decodes to empty bytes, a list containing a null decodes to null, and an unknown id fails
    the job.
    """

    def decode(ids: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        return concat_results(
            vocabulary.decode(ids[row_slice])
            for row_slice in slice_by_budget(sizes, SLICE_BYTES)
        )

    return F.arrow_udf(decode, "binary")(token_ids)


def _chunk_documents(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into chunks, shuffle them across tasks, and find the pre-token boundaries in both overlaps."""
    chunk_udf = make_text_udf(
        partial(_split_into_chunks, chunk_chars, overlap_chars), "array<string>"
    )
    boundary_udf = make_text_udf(
        partial(_find_overlap_boundaries, chunk_chars, overlap_chars),
        "head array<int>, tail array<int>",
    )
    return (
        docs.select(*document_key(), chunk_udf("text").alias("chunks"))
        .select(*DOCUMENT_KEY, F.posexplode_outer("chunks").alias("chunk_no", "chunk"))
        .groupBy(*DOCUMENT_KEY, "chunk_no", "chunk")
        .agg(F.count("*").alias("copies"))
        .withColumn("seen", boundary_udf("chunk"))
    )


def _merge_chunks_at_boundaries(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Trim each chunk to its split points, and concatenate adjacent chunks that share no boundary."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("chunk_no")
    next_head = F.lead("seen.head").over(doc_window)
    start_boundary = F.array_min(
        F.array_intersect(F.lag("seen.tail").over(doc_window), "seen.head")
    )
    end_boundary = F.array_min(F.array_intersect("seen.tail", next_head))
    start = F.coalesce(start_boundary, F.lit(0))
    end = F.when(next_head.isNull(), F.length("chunk")).otherwise(
        chunk_chars + F.coalesce(end_boundary, F.lit(0))
    )
    return (
        chunks.withColumns(
            {
                "opening": start_boundary,
                "own": F.col("chunk").substr(start + 1, end - start),
            }
        )
        .withColumn("stretch_no", F.count("opening").over(doc_window))
        .repartition(*DOCUMENT_KEY, "stretch_no")
        .groupBy(*DOCUMENT_KEY, "stretch_no", "copies")
        .agg(F.array_join(_collect_ordered("chunk_no", "own"), "").alias("stretch"))
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, texts: pa.Array
) -> pa.Array:
    def split_text(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
        return [text[start : start + chunk_chars + overlap_chars] for start in starts]

    return pa.array(map(split_text, as_strings(texts)), pa.list_(pa.string()))


def _find_overlap_boundaries(
    chunk_chars: int, overlap_chars: int, chunks: pa.Array
) -> pa.StructArray:
    """Return the pre-token end offsets in each chunk's head and tail overlaps, relative to the start of the overlap.

    Boundaries after whitespace are excluded, because how whitespace is split depends on the text that follows it.
    """
    heads, tails = [], []
    for chunk in as_strings(chunks):
        ends = [match.end() for match in SPLIT_PATTERN.finditer(chunk)]
        for boundaries, offset in ((heads, 0), (tails, chunk_chars)):
            max_end = offset + overlap_chars - _BOUNDARY_MARGIN
            boundaries.append(
                [
                    end - offset
                    for end in ends
                    if offset < end <= max_end and not chunk[end - 1].isspace()
                ]
            )
    return to_struct_array(
        head=pa.array(heads, pa.list_(pa.int32())),
        tail=pa.array(tails, pa.list_(pa.int32())),
    )
