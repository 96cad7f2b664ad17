"""Tests for license detection and inheritance on a synthetic source tree."""

import math
import random
import re
from collections import Counter

from pyspark.sql.functions import col

from cartledger.llm.license_templates import LICENSE_HEADERS
from cartledger.llm.licenses import scan_licenses
from cartledger.schemas import build_schema
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, make_df, get_physical_plan

FILE_SCHEMA = build_schema(doc_id="long", path="string", text="string")
MIT_FILE = f"Copyright (c) 2020 Ann Other\n\n{LICENSE_HEADERS['MIT']}"
BSD_HEADER = (
    f"Copyright Ann Other. All rights reserved.\n\n{LICENSE_HEADERS['BSD-3-Clause']}"
)

# (path, text, expected license, path of the file that declares the license)
SOURCE_TREE_CASES = [
    ("a/LICENSE", MIT_FILE, "MIT", "a/LICENSE"),
    ("a/main.c", "int main;", "MIT", "a/LICENSE"),
    ("a/license.py", "import this", "MIT", "a/LICENSE"),
    ("./a//deep/er/x.c", None, "MIT", "a/LICENSE"),
    *[("a/twice.c", "", "MIT", "a/LICENSE")] * 2,
    (
        "a/own.c",
        re.sub("(?m)^", " * ", BSD_HEADER) + "\nint x;",
        "BSD-3-Clause",
        "a/own.c",
    ),
    ("a/tag.c", "// SPDX-License-Identifier: GPL-2.0\nint y;", "GPL-2.0", "a/tag.c"),
    (
        "a/end.md",
        f"{generate_text(1, 50_000)}. Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "a/end.md",
    ),
    ("a/lib/COPYING", LICENSE_HEADERS["GPL-3.0"], "GPL-3.0", "a/lib/COPYING"),
    ("a/lib/x/y.c", "a fishing license is needed", "GPL-3.0", "a/lib/COPYING"),
    ("a/library/z.c", "int z;", "MIT", "a/LICENSE"),
    ("a/odd/Licence.txt", "Ask me first.", "NOASSERTION", "a/odd/Licence.txt"),
    ("a/odd/x.c", "int x;", "NOASSERTION", "a/odd/Licence.txt"),
    ("b/LICENSE-1", "Ask me first.", "NOASSERTION", "b/LICENSE-1"),
    ("b/LICENSE-2", LICENSE_HEADERS["ISC"], "ISC", "b/LICENSE-2"),
    ("b/LICENSE-3", LICENSE_HEADERS["Apache-2.0"], "Apache-2.0", "b/LICENSE-3"),
    ("b/x.c", "int x;", "ISC", "b/LICENSE-2"),
    ("c/x.c", "int x;", None, None),
    (None, "int x;", None, None),
    (None, "All rights reserved.", "LicenseRef-Proprietary", None),
]


def test_files_use_own_license_or_inherit_nearest(spark):
    files = make_df(
        spark,
        [(n, path, text) for n, (path, text, *_) in enumerate(SOURCE_TREE_CASES)],
        FILE_SCHEMA,
    )

    scanned = scan_licenses(files)

    expected = [
        (n, path, name, source, source not in (None, path))
        for n, (path, _, name, source) in enumerate(SOURCE_TREE_CASES)
    ]
    assert_same_rows(scanned.drop("similarity"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned))


def test_edge_case_documents_inherit_root_license(spark, odd_rows, odd_docs):
    root_license = make_df(
        spark, [(-1, "LICENSE", LICENSE_HEADERS["MIT"])] * bool(odd_rows), FILE_SCHEMA
    )
    files = odd_docs.unionByName(root_license, allowMissingColumns=True)

    scanned = scan_licenses(files).where(col("path") != "LICENSE")

    assert_same_rows(
        scanned.select("doc_id", "license"), [(row[0], "MIT") for row in odd_rows]
    )


def test_filtering_by_distinctive_terms_preserves_all_matches(spark):
    rng, terms = random.Random(7), "abcdefghij"
    texts = [" ".join(rng.choices(terms, range(20, 0, -2), k=4)) for _ in range(400)]
    templates = [("one", "a b c j"), ("other", "a a h i"), ("unseen", "a z")]
    doc_freq = Counter(term for text in texts for term in set(text.split()))

    def compute_tfidf(text: str) -> dict[str, float]:
        idf = {term: math.log(401 / (1 + doc_freq[term])) + 1 for term in text.split()}
        weights = {
            t: (1 + math.log(n)) * idf[t] for t, n in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text: str) -> tuple:
        vector = Counter(compute_tfidf(text))
        cosines = [
            (sum(w * vector[t] for t, w in compute_tfidf(template).items()), n)
            for n, template in templates
        ]
        return max(cosines) if max(cosines)[0] >= 0.75 else (None, None)

    files = make_df(
        spark, [(n, None, text) for n, text in enumerate(texts)], FILE_SCHEMA
    )
    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert sum(name is not None for *_, name in expected) > 10
    assert_same_rows(
        scan_licenses(files, templates)["doc_id", "similarity", "license"], expected
    )
