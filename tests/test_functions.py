import random

from acclaim.functions.numbers import truncate_to_long
from acclaim.functions.text import letter_words, tokens
from acclaim.runtime import create_local_df
from tests import brute_force

TEXT_FRAGMENTS = [
    *"abnst 19..,,:--''!()\"«é音😀İΣ\t\n  ́_/",
    "n't",
    "'s",
    "'ll",
    "'ve",
    " ",
    " ",
    "word",
]


def test_tokens_split_off_punctuation_and_clitics(spark):
    df = create_local_df(
        spark,
        [("Don't buy: well-made mp3, 1,200... it's THEIRS'.",), (None,)],
        "text string",
    )
    assert [row[0] for row in df.select(tokens("text")).collect()] == [
        [
            "do",
            "n't",
            "buy",
            ":",
            "well-made",
            "mp3",
            ",",
            "1,200",
            "...",
            "it",
            "'s",
            "theirs",
            "'",
            ".",
        ],
        [],
    ]


def test_tokens_and_letter_words_match_reference_tokeniser_on_random_text(spark):
    # Synthetic, deliberately garbled text.
    rng = random.Random(1)
    texts = [
        ("".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))),)
        for _ in range(30_000)
    ]
    df = create_local_df(spark, texts, "text string").select(
        "text", tokens("text"), letter_words("text")
    )
    for text, actual_tokens, words in df.collect():
        assert actual_tokens == brute_force.tokens(text), text
        assert words == [token for token in actual_tokens if token.isalpha()], text


def test_truncate_to_long_rounds_towards_zero_and_returns_zero_for_invalid_input(spark):
    expected = {
        **{
            "3.7": 3,
            " 5 ": 5,
            "\t7\n": 7,
            "1e2": 100,
            "-1": -1,
            "-2.9": -2,
            "+4": 4,
            ".5e1": 5,
            "5.": 5,
            "007": 7,
        },
        **{"120e-1": 12, "0.99999999999999999999": 0},
        **{"9223372036854775807": 2**63 - 1, "-9223372036854775808.9": -(2**63)},
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "1,234",
                "NaN",
                "5d",
                "1e",
                "٣",
                " 5",
                "1 2",
                "0x1f",
                "-0.5",
                "0e5",
            ],
            0,
        ),
        **dict.fromkeys(
            ["9223372036854775808", "1e19", "1e400", "1e99999999999", "1e-99999999999"],
            0,
        ),
    }
    df = create_local_df(spark, [(text,) for text in expected], "vote string")
    assert dict(df.select("vote", truncate_to_long("vote")).collect()) == expected
