import random
import re
from collections import Counter
from re import _parser

from nearkin.llm.license_signatures import SIGNATURES, parse_signatures
from nearkin.llm.licenses import scan_licenses
from tests.compare import collect_rows
from tests.llm.prose import EDGE_CASE_ROWS, create_documents_df, generate_text


def sample(rng, nodes):
    """Generate a random string that matches a parsed regular expression."""
    generators = {
        "LITERAL": chr,
        "IN": lambda members: sample(rng, [rng.choice(members)]),
        "CATEGORY": lambda _: rng.choice("123"),
        "BRANCH": lambda branch: sample(rng, rng.choice(branch[1])),
        "MAX_REPEAT": lambda repeat: "".join(
            sample(rng, repeat[2])
            for _ in range(rng.randint(repeat[0], min(repeat[1], 8)))
        ),
    }
    return "".join(generators[opcode.name](value) for opcode, value in nodes)


def run_license_scan(spark, rows, signatures=SIGNATURES):
    return collect_rows(
        create_documents_df(spark, rows).select(
            "text", scan_licenses("text", signatures).alias("scan")
        )
    )


def brute_force_license_scan(text):
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]
    normalized = f" {' '.join(words)} "
    matches = [
        (
            normalized.count(" ", 0, match.start()) - 1,
            normalized.count(" ", 0, match.end()),
            priority,
        )
        for priority, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            f"(?<= )(?:{signature.pattern})(?= )", normalized, re.ASCII
        )
    ]

    def contains(outer, inner):
        return (
            outer[0] <= inner[0]
            and inner[1] <= outer[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    outermost = [
        match
        for match in matches
        if not any(contains(other, match) for other in matches)
    ]
    detections = [
        a
        for a in outermost
        if not any(b[2] < a[2] and b[0] < a[1] and a[0] < b[1] for b in outermost)
    ]
    base_matches = [match for match in matches if SIGNATURES[match[2]].is_base]
    return len(words), *(
        sorted((start, end, SIGNATURES[index].label) for start, end, index in spans)
        for spans in (detections, base_matches)
    )


def extract_match_spans(matches):
    return [(match["start"], match["end"], match["label"]) for match in matches]


def test_every_signature_match_contains_a_keyword():
    rng = random.Random(13)
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:
        for _ in range(30):
            assert set(sample(rng, _parser.parse(signature.pattern)).split()) & set(
                signature.keywords
            ), signature


def test_matches_brute_force(spark):
    rng = random.Random(14)
    notices = [
        sample(rng, _parser.parse(signature.pattern)) for signature in SIGNATURES * 2
    ]
    notices += [
        "MIT\nLicense",
        "Apache-License",
        "general public license",
        "gnu",
        "2.0",
        generate_text(rng, 3),
    ] * 40
    rng.shuffle(notices)
    texts = [
        ", ".join(notices[start : start + 9]) for start in range(0, len(notices), 9)
    ]
    results = run_license_scan(
        spark,
        [
            *enumerate(texts),
            *EDGE_CASE_ROWS,
            (1, "MİT license, permit license, mit licensed, émit license"),
        ],
    )
    assert len(results) == len(texts) + len(EDGE_CASE_ROWS) + 1
    for text, scan in results:
        assert (
            scan["n_words"],
            extract_match_spans(scan["detections"]),
            extract_match_spans(scan["base"]),
        ) == brute_force_license_scan(text)


def test_known_notices_have_expected_labels_and_scores(spark):
    expected = {
        "Under the GNU Lesser General Public License, v2.1.": (
            ["lgpl-2.1"],
            ["gpl", "lgpl-2.1"],
            0.95,
        ),
        "CC BY-NC-SA 4.0. All rights reserved!": (
            ["cc-by-nc-sa", "proprietary"],
            ["cc-by-nc-sa", "proprietary"],
            0.85,
        ),
        "MIT License": (["mit"], ["mit"], 0.75),
        "A license to drive.": ([], [], 0.0),
    }
    for text, scan in run_license_scan(spark, list(enumerate(expected))):
        assert (
            [match["label"] for match in scan["detections"]],
            scan["labels"],
            scan["score"],
        ) == expected[text]


def test_containment_is_resolved_before_priority(spark):
    signatures = parse_signatures("inner b b\nright c b c\nleft a a b\ntwin c b c", 0.5)
    [(_, scan)] = run_license_scan(spark, [(1, "a b c, a b")], signatures)
    assert extract_match_spans(scan["detections"]) == [(1, 3, "right"), (3, 5, "left")]


def test_detects_all_notices_in_long_text(spark):
    [(_, scan)] = run_license_scan(
        spark, [(1, "the MIT license or the Apache License 2.0; " * 20_000)]
    )
    assert Counter(match["label"] for match in scan["detections"]) == {
        "mit": 20_000,
        "apache-2.0": 20_000,
    }
    assert scan["base"][-1]["start"] == scan["n_words"] - 4


def test_empty_table(spark):
    assert run_license_scan(spark, []) == []
