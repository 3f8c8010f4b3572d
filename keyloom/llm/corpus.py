"""Corpus tables, stored at ``<data_dir>/<name>.parquet``, and the models built from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from keyloom.llm.decontamination import Benchmark
from keyloom.llm.token_ids import Vocabulary
from keyloom.llm.toxicity import ToxicityModel, train_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Return true for documents in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def load_training_vocabulary() -> Vocabulary:
    """Load the tokenizer used to build training sequences from TOKENIZER_DIR."""
    return Vocabulary.load(TOKENIZER_FILE, end_id=2, by_word=True)


@dataclass(frozen=True)
class Corpus:
    """Reads ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and web ``pages``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def toxicity_model(self) -> ToxicityModel:
        """Train a toxicity model on the labelled documents outside the holdout set."""
        return train_toxicity_model(
            self.table("documents"), self.table("labels").filter(~is_held_out())
        )

    def benchmark(self) -> Benchmark:
        """Return the benchmark items to exclude from training data."""
        return Benchmark(self.table("benchmark"))
