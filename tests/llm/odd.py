"""Odd documents for the corpus operators."""

# Texts that the operators must take: empty, null, very long, odd white space, repeats.
ODD_TEXTS = [
    "The cat sat on the mat.", None, "", " ", "\n\n", "one", "tab\there  two  spaces \n new line ", "The cat sat on the mat.",
    "word " * 5000, "x" * 30000, "Straße ΣΑΣ éèà <|endoftext|> 漢字かな  nbsp  ", "it's they'll 123 4,5 --- ###", "  lead",
]


def odd_docs(spark):
    """Made-up documents with a repeated row, a shared id, null ids and a column that clashes with results."""
    rows = [(i, t, "en", f"src{i % 2}", 0, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[0], (3, "another text under the same id", None, None, None, None), (None, "no id", "en", "src0", 1, "x"), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, length string").repartition(3)
