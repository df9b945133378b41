"""Quality rules on whole texts: repeated words and lines, and bands of compression ratios.

Repetitive text compresses far better than prose, and encoded or random text far worse. The compressed size of
the whole text and of each fixed chunk is held against limits for its length, since short texts compress less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekeeper.llm.text import Texts, byte_set, map_texts, range_hashes, whole_windows, window_hashes, words_of

#: Bytes of a chunk; the rest at the end joins the last chunk.
CHUNK = 4096
#: From this many bytes on, the least and the most of raw bytes over compressed bytes that prose has.
#: Random base64 in lines stays below the least at any length: 1.19 up to 512 bytes, 1.26 up to 1,024, then 1.33.
BANDS = ((0, 0.0, 2.5), (256, 1.25, 3.0), (512, 1.3, 3.0), (1024, 1.45, 4.5), (4096, 1.45, 6.0), (16384, 1.5, 8.0))
#: Part of a text's chunks that must lie within the band for their length.
LEAST_SOUND_CHUNKS = 0.5
SYMBOL = byte_set(lambda b: chr(b) in "#*$%&|<>")
NOT_NEWLINE = byte_set(lambda b: b != 10)
NOT_CONTINUED = byte_set(lambda b: not 0x80 <= b <= 0xBF)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its owner has it elsewhere too, and whether it had it earlier."""
    order = np.lexsort((keys, owner))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = earlier[order[1:][same]] = True
    return again, earlier


def measure(texts: Texts, window: int = 5) -> list[np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    words, lines = words_of(texts), words_of(texts, NOT_NEWLINE)
    sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[texts.bounds])
    covered = np.zeros(len(texts.data) + 1, np.int64)
    covered[words.starts] += 1
    covered[words.ends] -= 1
    inside = np.cumsum(covered[:-1]) > 0

    owner = words.text_of_word()
    at = whole_windows(words, window)
    again, _ = repeated(window_hashes(range_hashes(texts, words.starts, words.ends), window)[at], owner[at]) if len(at) else (np.zeros(0, bool),) * 2
    hit = np.zeros(len(owner) + 1, np.int64)
    np.add.at(hit, at[again], 1)
    np.add.at(hit, at[again] + window, -1)
    repeat = np.bincount(owner, np.cumsum(hit[:-1]) > 0, len(texts))

    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_owner = lines.text_of_word()[worded]
    _, earlier = repeated(range_hashes(texts, lines.starts[worded], lines.ends[worded], 2), line_owner)
    return [words.counts, sums(inside & NOT_CONTINUED[texts.data]), sums(SYMBOL[texts.data]), np.bincount(line_owner, earlier, len(texts)), repeat]


def in_band(size: int, ratio: float, bands=BANDS) -> bool:
    """Whether a ratio is that of prose of so many bytes."""
    low, high = next((low, high) for least, low, high in reversed(bands) if size >= least)
    return low <= ratio <= high


def compression(data: memoryview, compress, bands=BANDS) -> tuple[float, bool, float]:
    """The whole text's ratio of raw to compressed bytes, whether it is in its band, and the part of the chunks that are."""
    size = len(data)
    if not size:
        return 0.0, True, 1.0
    ratio = lambda part: len(part) / len(compress(part))
    whole = ratio(data)
    sound = in_band(size, whole, bands)
    cuts = [*range(0, max(1, size // CHUNK) * CHUNK, CHUNK), size]
    if len(cuts) == 2:
        return whole, sound, float(sound)
    chunks = [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return whole, sound, sum(in_band(len(c), ratio(c), bands) for c in chunks) / len(chunks)


def judge(docs: DataFrame, text_col: str = "text", keep: list[str] = ["doc_id"], bands=BANDS) -> DataFrame:
    """Measure each whole text and judge it; one row per row of ``docs``.

    The columns ``keep``, the counts, ``ratio`` (0 for an empty text), ``in_band``, ``sound_chunks``, ``base_failed``
    (under 10 words, or over a fifth of the words in repeated five-word windows) and ``kept``: the base rules hold,
    and the ratios of the text and of at least half of its chunks are those of prose. A null text counts as empty.
    """

    def make():
        compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress

        def look(_: pa.RecordBatch, texts: Texts) -> list:
            view = memoryview(np.ascontiguousarray(texts.data))
            ratios = [compression(view[a:b], compress, bands) for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True)]
            return [*(c.astype(np.int64) for c in measure(texts)), *zip(*ratios, strict=True)]

        return look

    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = map_texts(docs, text_col, make, f"{counts}, ratio double, in_band boolean, sound_chunks double", keep)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("in_band") & (F.col("sound_chunks") >= LEAST_SOUND_CHUNKS))


def run_judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure and judge every document."""
    return judge(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", *COUNTS, "base_failed", "kept", "ratio", "sound_chunks")
