"""Flat binary token files, which contain only token ids, with an end-of-document id after each document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import binary_column, flatten_binary_column, chunk_slices
from gaugehouse.llm.frames import sort_deterministically, store
from gaugehouse.llm.tokens import TOKEN_DTYPE, CachingEncoder, read_vocabulary
from gaugehouse.session import configure, shuffle_partitions

END_OF_DOCUMENT = 50256
BLOCK_TOKENS = 1 << 22
# The prefix scan runs within groups of this many blocks and then across groups, so no task processes a whole file.
BLOCKS_PER_STRETCH = 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
    dtype: str = "<u2",
) -> None:
    """Tokenize documents and write one file per partition, ordered by `doc_id`, to a new folder.

    `dtype` is the NumPy type of the ids. Null text is treated as empty. The end token's string is encoded as ordinary
    text, so it cannot terminate a document early. The job fails if an id overflows `dtype` or equals `end_id`.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(vocabulary, plain_text=True)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                ids, offsets = flatten_binary_column(
                    encoder.encode(batch["text"][chunk]), TOKEN_DTYPE
                )
                if ids.max(initial=0) > np.iinfo(dtype).max or end_id in ids:
                    raise ValueError(
                        f"The ids of a text must fit into {dtype} and differ from {end_id}."
                    )
                yield pa.record_batch(
                    {"ids": binary_column(ids.astype(dtype), offsets)}
                )

    # The text writer copies each row's bytes followed by the line separator, and only commits complete files.
    encoded_df = (
        sort_deterministically(docs)
        .mapInArrow(encode_batches, "ids binary")
        .select(F.col("ids").cast("string"))
    )
    line_sep = np.array(end_id, dtype).tobytes().decode("latin-1")
    encoded_df.write.option("encoding", "ISO-8859-1").text(
        folder, compression="none", lineSep=line_sep
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int = END_OF_DOCUMENT,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the files under `path`, which must be on a file system Arrow supports.

    Returns one row per document: `file`, `doc_index` and `start` within that file, `n_tokens` excluding the end id,
    and `terminated`. Files of any size are scanned in independent blocks. A prefix scan then gives each block the
    number of documents that ended before it and the end position of the last one.

    Two consecutive end ids delimit a document of 0 tokens. Ids after a file's last end id form an unterminated
    document, and trailing bytes that do not form a whole id are ignored. Empty files and folders produce no rows.
    """
    files_df = (
        configure(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    sizes_df = files_df.selectExpr(
        "_metadata.file_path AS file",
        f"length div {np.dtype(dtype).itemsize} AS file_tokens",
    )
    blocks_df = sizes_df.where("file_tokens > 0").selectExpr(
        "*", f"explode(sequence(0L, (file_tokens - 1) div {block_tokens})) AS block"
    )
    scanned_df = store(
        blocks_df.repartition(shuffle_partitions(spark), "file", "block").mapInArrow(
            partial(_scan_blocks, end_id, np.dtype(dtype), block_tokens),
            "file string, file_tokens long, block long, n_ends long, last_end long, ends array<long>",
        )
    )
    doc_ends_df = scanned_df.join(
        _prefix_scan_blocks(scanned_df), ["file", "block"]
    ).selectExpr("*", "posexplode(ends) AS (nth, end)")
    start = F.expr("coalesce(get(ends, nth - 1), end_before, -1) + 1")
    return doc_ends_df.select(
        "file",
        F.expr("docs_before + nth AS doc_index"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("file_tokens")).alias("terminated"),
    )


def _scan_blocks(
    end_id: int, dtype: np.dtype, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block in enumerate(batch.to_pylist()):
            block_start = block["block"] * block_tokens
            num_tokens = min(block_tokens, block["file_tokens"] - block_start)
            file_system, path = FileSystem.from_uri(block["file"])
            with file_system.open_input_file(path) as file:
                ids = np.frombuffer(
                    file.read_at(
                        num_tokens * dtype.itemsize, block_start * dtype.itemsize
                    ),
                    dtype,
                    num_tokens,
                )
            doc_ends = block_start + np.flatnonzero(ids == end_id)
            if block_start + num_tokens == block["file_tokens"] and ids[-1] != end_id:
                doc_ends = np.append(doc_ends, block["file_tokens"])
            end_columns = {
                "n_ends": [len(doc_ends)],
                "last_end": [doc_ends.max(initial=-1)],
                "ends": [doc_ends],
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.slice(row, 1).columns)) | end_columns
            )


def _prefix_scan_blocks(scanned_df: DataFrame) -> DataFrame:
    """Run an exclusive prefix scan over each file's blocks.

    `docs_before` is the number of document ends in earlier blocks, and `end_before` is the position of the last one.
    """

    def exclusive_scan(
        df: DataFrame,
        partition_cols: list[str],
        order_col: str,
        docs_col: str,
        end_col: str,
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select(
            *partition_cols,
            order_col,
            F.sum("n_ends").over(window).alias(docs_col),
            F.max("last_end").over(window).alias(end_col),
        )

    blocks_df = scanned_df.withColumn(
        "stretch", F.expr(f"block div {BLOCKS_PER_STRETCH}")
    )
    agg_exprs = F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    group_totals_df = blocks_df.groupBy("file", "stretch").agg(*agg_exprs)
    within_group_df = exclusive_scan(
        blocks_df, ["file", "stretch"], "block", "near_docs", "near_end"
    )
    across_groups_df = exclusive_scan(
        group_totals_df, ["file"], "stretch", "far_docs", "far_end"
    )
    return within_group_df.join(across_groups_df, ["file", "stretch"]).selectExpr(
        "file",
        "block",
        "zeroifnull(near_docs) + zeroifnull(far_docs) AS docs_before",
        "greatest(near_end, far_end) AS end_before",
    )
