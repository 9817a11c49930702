"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Callable, Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.tables import DOCUMENTS, held_out
from cupel.llm.words import map_texts
from cupel.operators.ranking import top_n_per_key
from cupel.session import create_local_df

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 500
DICTIONARY_BYTES = 2**14
MIN_MARGIN = 0.01
MAX_LANGUAGES = 1000

# Compress in independent blocks; otherwise back-references within a long text would outweigh the dictionary.
_BLOCK_BYTES = 1024
# Lower compression levels miss too many dictionary matches.
_LEVEL = 6
# Each language's words are ranked in this many hash buckets, each keeping enough to fill its share of the dictionary.
_WORD_SLICES = 256
_DICTIONARY_WORD_PATTERN = r"[\p{L}\p{M}]{1,24}"
_ASCII_SIGNS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


def train_dictionaries(
    documents: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a raw-content dictionary of frequent words per ``lang``, most frequent last for the shortest offsets.

    Words are counted in about ``sample_documents`` texts per language, sampled by hash so that no text is
    shuffled. Rows with a null language or no letters are ignored; if no rows remain, the result is empty.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, since every task holds all dictionaries.
    """
    valid_df = documents.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than the {MAX_LANGUAGES} values allowed")
    joined_df = valid_df.join(
        F.broadcast(
            create_local_df(
                documents.sparkSession, lang_counts, "lang string, size bigint"
            )
        ),
        "lang",
    )
    sample_df = joined_df.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.col("size")) < sample_documents
    )

    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_DICTIONARY_WORD_PATTERN), 0)
    )
    counts_df = (
        sample_df.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    counts_df = counts_df.withColumn("lot", F.xxhash64("word")).withColumn(
        "slice", F.pmod("lot", F.lit(_WORD_SLICES))
    )
    words_per_slice = dictionary_bytes // 2 // _WORD_SLICES + 1
    top_words_df = top_n_per_key(
        counts_df, ["lang", "slice"], [F.desc("count"), F.desc("lot")], words_per_slice
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("count", "lot", "word")))["word"], " "
    )
    content = F.substring(
        F.concat(content, F.lit(" ")).cast("binary"),
        -dictionary_bytes,
        dictionary_bytes,
    )
    return {
        lang: bytes(dictionary)
        for lang, dictionary in top_words_df.groupBy("lang").agg(content).collect()
    }


def identify_language(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``margin`` and ``rejected`` columns, computed independently from each full text.

    ``margin`` is the best dictionary's relative size reduction over the runner-up, or 1 if there is only one
    dictionary. Texts below ``min_margin``, such as unknown-language or bilingual texts, are rejected but
    still get their best language, with ties broken alphabetically. If a text is null or has no letters,
    or there are no dictionaries, it is labeled ``und`` and rejected with a margin of 0.
    Returns one row per input row, without a shuffle.
    """
    dictionaries = dict(dictionaries)

    def build_predictor() -> Callable[[pa.Array], pa.Array]:
        compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        result_type = pa.struct({"lang": pa.string(), "margin": pa.float64()})
        return lambda texts: pa.array(
            [_predict_language(text, compressors) for text in texts.to_pylist()],
            result_type,
        )

    prediction = map_texts(
        "text", build_predictor, "struct<lang: string, margin: double>"
    )
    rejected = (prediction["lang"] == UNDETERMINED) | (
        prediction["margin"] < min_margin
    )
    return documents.withColumns(
        {
            "lang_pred": prediction["lang"],
            "margin": prediction["margin"],
            "rejected": rejected,
        }
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Omit the frame's magic number and content size; this fixed overhead would dilute the margin for short texts.
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not regex.search(r"\p{L}", text):
        return UNDETERMINED, 0.0
    normalized = b" ".join(
        [b"", *text.lower().encode().translate(_ASCII_SIGNS_TO_SPACES).split(), b""]
    )
    # Pad each block because the encoder does not search for matches in the last bytes of its input.
    blocks = [
        normalized[i : i + _BLOCK_BYTES] + bytes(32)
        for i in range(0, len(normalized), _BLOCK_BYTES)
    ]
    sizes = sorted(
        (sum(len(compressor.compress(block)) for block in blocks), lang)
        for lang, compressor in compressors.items()
    )
    (best_size, lang), *runners_up = sizes
    return lang, 1 - best_size / runners_up[0][0] if runners_up else 1.0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% holdout from training; ``score`` is the margin."""
    documents = DOCUMENTS.read(spark, sf_dir)
    predictions_df = identify_language(
        documents, train_dictionaries(documents.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", F.col("margin").alias("score"), "rejected"
    )
