"""A small encyclopedia dataset of edge cases. All data, including corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from topicloom.sources.tables import SCHEMAS

THEMES = {
    "sport": "tim musim bola klub liga wasit gawang piala".split(),
    "nature": "spesies ordo genus filum famili sayap daun akar".split(),
    "music": "album lagu musik band grup gitar nada café".split(),
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
OUT_OF_VOCABULARY_TEXT = "asingsekali " * 20
ZERO_IDF_TEXT = "rujukan " * 20
EDGE_CASE_TEXTS = [
    None,
    "",
    " " * 150,
    "x" * 99,
    "bola " * 20,
    "bola " * 10_000,
    "bola " * 10_000 + "x",
    "spesies " * 14,
    "🌋" * 60,
    OUT_OF_VOCABULARY_TEXT,
    ZERO_IDF_TEXT,
    '<a href="http://x.example">album</a> <b\n>LAGU</b>\r\n' * 8
    + ' nada, "gitar" \\ ' * 8,
    "the yang İstanbul ΟΔΟΣ km² h2o 𠀡𠁆𠀡 ｚｚｚ abc٣def cafés a<>b ___ < " * 6,
]


def themed_text(rng: random.Random, theme: str, num_words: int = 30) -> str:
    """Generate text from one theme, plus a few words from any theme and a fixed heading."""
    all_words = [word for theme_words in THEMES.values() for word in theme_words]
    sampled_words = rng.choices(THEMES[theme], k=num_words) + rng.choices(
        all_words, k=num_words // 6
    )
    return " ".join(sampled_words) + "\n\nRujukan"


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "articles": _make_articles(rng),
        "article_edits": _make_edits(rng),
        "dump_records": _make_dump_records(rng),
        "pages": [
            (i, None, text)
            for i, text in enumerate([*EDGE_CASE_TEXTS, "<<a>>", "<", "<>"])
        ],
        "stop_words": [
            *(
                ("id", word)
                for word in ("yang", "yang", "di", "Bola", " tim", "", None, "the")
            ),
            *(
                ("en", word)
                for word in ("the", "it's", "a\\", "${x}", "well-known", "ñandú")
            ),
            ("nl", "liga"),
        ],
        "run_configs": [
            ("standard", 100, 50_000, 15, 20, 25, 25_000, 5, 0.85, 15),
            ("open", 0, 60_000, 0, 2, 1, None, 1, None, 1),
            ("capped", 100, 50_000, 15, 2, 1, 3, 2, 7.0, 1),
            ("nothing_fits", 70_000, 80_000, -1, 2, 1, 5, 1, 0.1, 1),
            ("crossed", 5, 4, 1, 2, 1, 5, 1, 0.1, 1),
            ("no_terms", 1, 4, 1, 2, 1, 0, 1, 0.1, 1),
            ("blank", *[None] * 9),
        ],
        **_make_models(rng),
    }


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_articles(rng: random.Random) -> list[tuple]:
    """Generate articles created at month boundaries. A third are one bot's duplicates of a text."""
    themed = [(theme, themed_text(rng, theme)) for theme in list(THEMES) * 20]
    edge_cases = [(rng.choice([None, "", "Sport"]), text) for text in EDGE_CASE_TEXTS]
    duplicates = [("nature", themed_text(rng, "nature"))] * 36
    rows = []
    for index, (category, text) in enumerate(edge_cases + themed + duplicates):
        month_start = datetime(2024, rng.choice([1, 2, 3, 7]), 1, tzinfo=timezone.utc)
        rows.append(
            (
                index - 3 if index < 100 else index << 33,
                None,
                rng.choice([None, "", 'Kota "A", B']),
                text,
                rng.choice([None, "id", "id", "ID"]),
                None if index % 7 == 0 else category,
                (
                    7001
                    if index >= len(edge_cases + themed)
                    else rng.choice([None, 1, 2, 3])
                ),
                rng.choice(
                    [None, month_start, month_start - timedelta(microseconds=1)]
                ),
                None if index % 5 == 0 else NEW_YEAR + timedelta(days=1),
            )
        )
    return rows


def _make_edits(rng: random.Random) -> list[tuple]:
    """Generate edits with coarse timestamps, so many tie with each other and with the snapshot."""
    rows = []
    for edit_id in rng.sample(range(1_000), 120):
        event_time = NEW_YEAR + timedelta(
            days=rng.randrange(4), seconds=-rng.randrange(2)
        )
        delay_seconds = rng.choice([0, 1, 86_400, 86_400.000001, 3 * 86_400])
        text = themed_text(rng, rng.choice(list(THEMES))) + " katabaru"
        rows.append(
            (
                edit_id,
                rng.choice([1, rng.randrange(40), rng.randrange(95, 110)]),
                rng.choice(["create", "edit", "edit", "edit", "delete"]),
                event_time,
                event_time + timedelta(seconds=delay_seconds),
                None,
                text if edit_id % 3 else rng.choice(EDGE_CASE_TEXTS),
            )
        )
    rows_with_duplicates = rows + rows[:10] + rows[10:11] * 60
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _make_dump_records(rng: random.Random) -> list[tuple]:
    texts = [themed_text(rng, theme) for theme in list(THEMES) * 8] + EDGE_CASE_TEXTS[
        1:
    ]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    timestamp = "2024-01-31T09:30:00Z"
    records = [
        f'{i},{i + 100},{timestamp},u,"a, b",{text}' for i, text in enumerate(quoted)
    ]
    raw_ids = [
        "",
        '""',
        '"7"',
        "+7",
        "-7",
        " 7",
        "12.5",
        "1e3",
        "n/a",
        "٣",
        "9223372036854775808",
    ]
    records += [f"{page_id},2,{timestamp},u,t,{quoted[0]}" for page_id in raw_ids]
    raw_timestamps = ["", "2024-02-30T09:30:00Z", "2024-01-31", "2024-01-31 09:30:00"]
    records += [
        f'1,1.5,{raw_timestamp},\\,"\\",{quoted[1]}' for raw_timestamp in raw_timestamps
    ]
    records += [
        None,
        "",
        " ",
        '""',
        "#stray line",
        "5",
        ",,,,,",
        "1,2",
        records[0],
        records[0],
    ]
    records += [records[1] + ",extra,", "id,revision,updated_at,url,title,text"]
    file_names = ["dump-0.csv", "2024", "a b/c=d.csv"]
    return [(i, rng.choice(file_names), record) for i, record in enumerate(records)]


def _make_models(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate models with term ID gaps, tied weights, a zero-IDF term and unused terms."""
    tables = {"saved_models": [], "saved_vocab": [], "saved_weights": []}
    for name, num_topics, num_themes in (
        ("current", 20, 3),
        ("previous", 4, 2),
        ("coarse", 2, 1),
    ):
        priors = [rng.uniform(0.03, 0.2) for _ in range(num_topics)]
        tables["saved_models"].append((name, NEW_YEAR, priors, 0.05))
        terms = [
            (t, word) for t in range(num_themes) for word in list(THEMES.values())[t]
        ]
        terms += [(0, "rujukan"), (1, "takterpakai"), (1, "𠀡𠁆𠀡"), (1, "ｚｚｚ")]
        rng.shuffle(terms)
        for position, (theme, term) in enumerate(terms):
            idf = 0.0 if term == "rujukan" else rng.uniform(0.2, 3)
            topic_weights = [
                rng.choice([5.0, 40.0, 90.0] if topic % 3 == theme else [0.3, 1.0])
                for topic in range(num_topics)
            ]
            tables["saved_vocab"].append((name, 3 * position + 5, term, idf))
            tables["saved_weights"].append((name, 3 * position + 5, topic_weights))
    return tables
