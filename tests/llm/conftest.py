import pytest


@pytest.fixture(scope="session", autouse=True)
def shared_folder(spark, tmp_path_factory):
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents with null values, repeated texts and clashing extra columns."""

    def build(texts):
        rows = [(i, t, "en", None, 0.5, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, score double, bits string")

    return build
