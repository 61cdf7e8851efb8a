"""Build training sequences from raw documents: filter, deduplicate, mask secrets and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. See each operator for how it handles null,
empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.errors import InputError
from almoner.llm.jobs import training_sequences
from almoner.llm.line_dedup import drop_repeated_lines
from almoner.llm.near_dedup import drop_near_duplicates
from almoner.llm.quality_classifier import NeighbourModel, drop_low_quality
from almoner.llm.secret_samples import generate_labelled_samples
from almoner.llm.secret_scan import CharacterModels, redact_secrets
from almoner.runtime.files import file_exists
from almoner.runtime.staging import StagingArea, releasing_shuffles, materialise_parquet
from almoner.sources.outputs import Location, output_folder
from almoner.sources.tables import load_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = NeighbourModel.train(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each line in only one document."""
    return drop_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles).

    Given five or more duplicates, line deduplication leaves one intact and reduces the rest to stubs. Documents
    with removed lines are therefore also compared by their original text in ``sf_dir``, and the most complete is kept.
    """
    return drop_near_duplicates(docs, originals=load_table(spark, sf_dir, "documents"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving the surrounding text."""
    return redact_secrets(docs, CharacterModels.train(generate_labelled_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to 2,048 token ``ids`` with their source ``doc_ids``."""
    return training_sequences(spark, {"documents": docs})


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]

# Output table names for the stages whose results are retained after the run.
OUTPUT_TABLES = {"secret_scan": "cleaned_documents", "best_fit_packing": "sequences"}


def run(spark: SparkSession, sf_dir: str, output: Location | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each as Parquet, and return the final result.

    ``OUTPUT_TABLES`` are written to ``output``, which defaults to a new folder in shared storage. Each
    intermediate table is released once the next stage has read it.

    Raises:
        InputError: If an output table already exists in ``output``. Existing data is never overwritten.
    """
    folder = output_folder(spark, output)
    docs = load_table(spark, sf_dir, "documents")
    output_paths = {name: f"{folder}/{table}" for name, table in OUTPUT_TABLES.items()}
    if any(file_exists(spark, path) for path in output_paths.values()):
        raise InputError(
            f"{folder} holds the tables of an earlier run; name a new folder"
        )
    with StagingArea() as staging_area, releasing_shuffles(spark):
        for name, stage in STAGES:
            result = stage(spark, docs, sf_dir)
            docs = (
                materialise_parquet(result, output_paths[name])
                if name in output_paths
                else staging_area.replace(result)
            )
    return docs
