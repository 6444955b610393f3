"""Small document tables for the corpus tests; all texts are made up."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

PASSAGE = " ".join(f"word{i}" for i in range(60))


def documents(spark, rows):
    """Rows of ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    return spark.createDataFrame(
        [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows], DOCS
    )


def odd_documents(spark):
    """NULLs, empty and long texts, repeated rows and repeated ids."""
    return documents(spark, [
        (1, None), (2, ""), (3, " \t\n"), (4, PASSAGE, None), (4, PASSAGE, None), (5, PASSAGE + "\n" + PASSAGE),
        (None, "a text without an id, long enough to count\n\n"), (6, "x " * 50_000), (7, "É ñ 漢字 🙂 line"), (7, "other text"),
    ])


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)
