"""Small test corpora. All words, toxic terms and malformed texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import functions as F

from tests.compare import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": [
        "ka",
        "ri",
        "to",
        "mel",
        "sun",
        "da",
        "vo",
        "ni",
        "pe",
        "lor",
        "sa",
        "ti",
    ],
    "south": ["zé", "qu", "ôb", "gua", "jí", "xe", "bru", "ç", "fy", "ûh"],
    "east": ["жа", "ко", "ли", "бу", "ст", "ре", "мо", "ны"],
}

# Names that collide with the operators' output and temporary columns, or are hard to quote.
CONFLICTING_COLUMNS = (
    "id digest size spans kept score first label node turn count group x copies copy target bucket "
    "start task distance n_words n_tokens class_id lang_pred _ __________ a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "  two  spaces \n\n and\ttabs\r\n",
    "no\u00a0break\u2003em\u3000wide\u0085next\u2028line \u00a0 \x1c \x00",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>b ▁mark ▁▁",
    "it's they'll 12345 3.14 #*$%&|<> ---",
    "😀😀 👩\u200d👩\u200d👧 漢字かな交じり文 e\u0301 \U0010fffd",
    "x" * 700,
    " " * 300 + "indented",
    "ab " * 150,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, num_words, lang="north"):
    """Generate sentences with a total of `num_words` synthetic words."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).rstrip()


def make_edge_case_rows(long_text_words=6000):
    """Build rows covering nulls in each column, empty and long text, and duplicate IDs and rows."""
    rng = random.Random(1)
    duplicate_row = (900, generate_text(rng, 60), "north", "web")
    return [
        *((800 + i, text, "north", "web") for i, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        (900, generate_text(rng, 30) + " " + duplicate_row[1], "north", None),
        (None, duplicate_row[1], None, "web"),
        (None, generate_text(rng, 40), "north", "web"),
        (None, None, None, None),
        (-5, generate_text(rng, long_text_words), "north", "books"),
    ]


def documents(spark, rows):
    """Create a documents DataFrame with `CONFLICTING_COLUMNS` set to a sentinel value."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
    )


def assert_columns_preserved(results, output_columns):
    """Assert that the result dicts preserve the input columns the operator does not overwrite."""
    passthrough_columns = set(CONFLICTING_COLUMNS) - set(output_columns)
    assert results[0].keys() == {
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMNS,
        *output_columns,
    }
    assert {row[name] for row in results for name in passthrough_columns} == {"theirs"}


def query_corpus(corpus_dir, sql):
    """Run a DuckDB query on the corpus in `corpus_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()
