import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A table of documents from ``(doc_id, text[, source[, lang]])`` rows,
    with extra columns whose names the operators use inside."""

    def build(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).selectExpr("*", "'x' AS digest", "1 AS bucket", "2 AS size", "3 AS a", "'y' AS component_id")

    return build
