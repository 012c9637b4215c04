"""Generate small input tables that cover edge cases.

All data is synthetic, and much of it is deliberately corrupted. It includes frequent nulls, a small
vocabulary to force ties and duplicates, one hot track key, and malformed JSON and CSV.
"""

import csv
import io
import random
from datetime import datetime

from tests import builders
from tests.builders import at
from trackpulse.schemas import MEASURES, PLAY_COLUMNS, UNIT_MEASURES

# Large enough that consecutive IDs collide when cast to double.
FIRST_ID = 1_459_000_000_000_000_000

TITLE_WORDS = (
    "love night the in Heart shadow shadows river Déjà 100% 봄날 stone stole".split()
)
TYPOS = "nigt hearts shadov rver stome nights".split()
NAMES = [
    "Ann",
    "ann ",
    "The Bo",
    "DJ Cy",
    "Dee, The Night",
    "E {Love}",
    "Fée",
    "",
    None,
]
TAGS = (
    "NowPlaying nowplaying NOWPLAYING NowPlayingLive rock Rock música jazz 音楽".split()
)
EXTRA_TOKENS = [
    "@dj",
    "@DJ",
    "$ABC",
    "https://a.example/x?y",
    "http://B.example:80",
    "🎵",
    "привет",
]
MEASURE_VALUES = [0, 0.2, 0.33, 0.5, 0.66, 0.8, 1, 1.25, 1 / 64]
STORED_IDS = ["A0", "A0", "A1", "a1", " A2", "{A3}", ""]
SYMBOLS = ["", " ", '"', ",", "\\", "\n", "\r\n", "&amp;", "_"]


class _EdgeCaseGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def some(self, options, max_count: int) -> list:
        return self.choices(options, k=self.randint(0, max_count))

    def phrase(self, words, max_words: int) -> str:
        return " ".join(self.some(words, max_words))

    def holed(self, row: dict, *preserved_fields: str, share: float = 0.06) -> dict:
        return {
            k: v if k in preserved_fields or self.random() > share else None
            for k, v in row.items()
        }

    def track_id(self) -> str:
        return (
            "T0"
            if self.random() < 1 / 3
            else f"{self.choice('TTTt')}{self.randrange(90)}"
        )

    def time(self, days: int) -> datetime:
        minutes = self.pick(0, 0, 15, 30, 60, 90, 1439)
        return at(minutes, days=-self.randrange(days), ms=self.pick(0, 0, 1, -1, 999))

    def sound(self) -> dict:
        values = {
            **{name: self.choice(MEASURE_VALUES) for name in UNIT_MEASURES},
            "valence": round(self.random(), 6),
            "key": self.randint(-2, 12),
            "loudness": self.pick(-7.5, -7.5625, -60, -61, 0, 2.5),
            "tempo": self.pick(0, 120.0005, 99.999, 2.022e7),
            "duration_ms": self.pick(0, 232_500, 233_500, 2_022_000, 2**31 - 1),
            "time_signature": self.randint(2, 8),
            "mode": self.pick(0, 1, 1, 2),
        }
        return self.holed(values, share=0.03)

    def track(self, id_track: str) -> dict:
        title = " ".join(self.some(TITLE_WORDS, 2) + [self.choice(TITLE_WORDS)])
        credits = [
            self.holed({"id": f"A{self.randrange(70)}", "name": self.choice(NAMES)})
            for _ in range(self.pick(0, 1, 1, 1, 2, 4))
        ]
        title_variants = (f" {title} (Live)", f"{title} - Edit")
        hot_artist = {"id": "A0", "name": "Ann"}
        row = {
            "id_track": id_track,
            "name": self.pick(title, title, "Love Night", *title_variants, ""),
            "popularity": self.pick(0, 50, 50, 80, -1),
            "artists": self.pick([hot_artist], [], []) + credits + self.some([None], 1),
            "isrc": self.pick("", None, f"X{self.randrange(15)}"),
            "release_date": self.pick("0000", "1999", "2010-05", "2020-01-31"),
            "explicit": self.random() < 0.5,
        }
        return self.holed(row, "id_track")

    def play(self, id_tweet: int) -> dict:
        audio_features = (
            dict.fromkeys(MEASURES) if self.random() < 0.15 else self.sound()
        )
        row = builders.play(
            id_tweet,
            text_tweet=self.phrase(TITLE_WORDS + SYMBOLS + ["ann"], 5),
            created_at=self.time(days=18),
            id_track=self.track_id() if self.random() < 0.97 else "",
            name=self.pick("", "Night in the ", "100% ")
            + self.phrase(TITLE_WORDS + SYMBOLS, 3),
            popularity=self.pick(0, 20, 50, 50, 50, 100, 255, -(2**31)),
            artists_id="{" + ",".join(self.some(STORED_IDS, 3)) + "}",
            artists_name="{" + ",".join(self.some(NAMES[:-1], 3)) + "}",
            **audio_features,
        )
        return self.holed(row, "id_tweet", *MEASURES)

    def post(self, id_tweet: int, fetched_at: datetime) -> dict:
        words = self.some(TITLE_WORDS + TYPOS + NAMES[:-1] + ["live", "edit"], 6)
        words += self.some(EXTRA_TOKENS + SYMBOLS, 2) + [
            f"#{tag}" for tag in self.some(TAGS, 4)
        ]
        self.shuffle(words)
        text = " ".join(words)
        entities = builders.extract_entities(text)
        random_span = {
            "start": self.randint(-1, 9),
            "end": self.pick(0, 3, 12, None, 2**31 - 1),
        }
        entity_type = self.choice(list(entities))
        entities[entity_type] += self.pick(
            [], [], [], [random_span], [random_span, None, random_span]
        )
        person = {
            "type": "Person",
            "probability": self.pick(0.4, 0.5, 0.9),
            "start": 0,
            "end": 2,
        }
        names = self.some([*NAMES, "FÉE"], 2)
        entities["annotations"] = [
            self.holed(person | {"normalized_text": name}) for name in names
        ]
        timestamp = self.time(days=2).isoformat(timespec="milliseconds")[:-6]
        edge_case_timestamps = (
            f"{timestamp[:-4]}Z",
            timestamp,
            "2023-02-30T00:00:00Z",
            "unknown",
            f"{timestamp}Z\n",
        )
        created_at = (
            f"{timestamp}Z"
            if self.random() < 0.8
            else self.choice(edge_case_timestamps)
        )
        row = builders.post(
            id_tweet, text, created_at=created_at, fetched_at=fetched_at
        )
        row["entities"] = self.holed(entities)
        return self.holed(row, "id_tweet", "text", "fetched_at")

    def landed(self, response: dict) -> dict:
        body = response["body"]
        if self.random() < 0.25:
            truncated_body = body[: self.randrange(len(body))]
            extended_bodies = (body * 2, f"{body}}}", f"[{body}]")
            body = self.pick(
                truncated_body, body[:-1], *extended_bodies, "{}", "null", "", None
            )
        minutes = self.pick(0, 10, 30, 40, 150, 180, 600, 1440 * 30) + self.pick(
            0, 0, 0, 60
        )
        return response | {
            "body": body,
            "status_code": self.pick(200, 200, 200, 200, 200, None, None, 429, 502),
            "fetched_at": at(minutes, ms=self.pick(0, 0, 1)),
        }

    def csv_record(self, id_tweet: int) -> str:
        row = self.play(id_tweet)
        row["created_at"] = (
            row["created_at"] and f"{row['created_at']:%Y-%m-%d %H:%M:%S.%f}"[:-3]
        )
        fields = [row[name] for name in PLAY_COLUMNS]
        if self.random() < 0.4:
            corrupt_values = (
                "7.0",
                "7.5",
                "1e-3",
                "1e99",
                "NaN",
                " 1",
                "-3",
                "1f",
                "9" * 20,
                "2023-01-08",
            )
            fields[self.pick(0, 2, 6, 9, 11, 21)] = self.choice(corrupt_values)
        fields = self.pick(
            fields, fields, fields, fields[:21], fields[:5], [*fields, ""], []
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(fields)
        record = buffer.getvalue().removesuffix("\r\n")
        return record.removesuffix('"') if self.random() < 0.1 else record


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    catalog = [gen.track(f"T{i}") for i in range(80)]
    posts = [
        gen.post(FIRST_ID + i, at(30 * poll))
        for i in range(280, 520)
        for poll in gen.sample(range(6), gen.pick(1, 1, 2, 3))
    ]
    track_features = [
        builders.features(f"T{i}", fetched_at=at(days=day), **gen.sound())
        for i in range(85)
        for day in range(gen.pick(0, 1, 1, 1, 2))
    ]

    texts = [
        "Hot Song",
        "Hot Song",
        "hot song",
        " Hot Song",
        "Other ",
        "",
        " ",
        "Never searched",
    ]
    search_queries = texts[:-1] + TITLE_WORDS

    def generate_page_post() -> dict | None:
        id_tweet = FIRST_ID + gen.randrange(250, 350)
        valid_post = builders.post(id_tweet, f"#NowPlaying {gen.choice(texts)}")
        malformed_id_post = valid_post | {
            "id_tweet": gen.pick("-5", "x", "9" * 19, "007", "7\n")
        }
        edge_cases = (
            gen.post(id_tweet, at()),
            malformed_id_post,
            valid_post | {"text": None},
            None,
        )
        return valid_post if gen.random() < 0.6 else gen.choice(edge_cases)

    def generate_search_hit() -> dict | None:
        track = gen.track(gen.track_id())
        return gen.pick(track, track, track, track | {"id_track": None}, None)

    def generate_feature_record() -> dict | None:
        record = builders.features(gen.track_id(), **gen.sound())
        return gen.pick(record, record, record, record | {"id_track": None}, None)

    def generate_list(factory, max_count: int) -> list:
        return [factory() for _ in range(gen.randint(0, max_count))]

    plays = [gen.play(FIRST_ID + i) for i in range(300)] + [gen.play(-1), gen.play(7)]
    history_rows = plays[:20] + [
        gen.play(FIRST_ID + gen.randrange(260, 340)) for _ in range(150)
    ]
    batch_ids = ["20230101235959", "20230102000000", "20230109120000", "20230110000000"]
    files = [
        "20230108120000.csv",
        "20230108123000.csv",
        "20231399000000.csv",
        "a b=c.csv.csv",
    ]
    return {
        "plays": plays,
        "play_history": [
            {"row_id": i, "batch_id": gen.choice(batch_ids), **row}
            for i, row in enumerate(gen.sample(history_rows, len(history_rows)))
        ],
        "batch_lines": [
            {
                "line_id": i,
                "file_name": files[i % len(files)],
                "line_no": i // len(files) + 1,
                "csv_text": gen.csv_record(FIRST_ID + gen.randrange(280, 320)),
            }
            for i in range(200)
        ],
        "posts": posts + posts[:15],
        "post_pages": [
            gen.landed(builders.post_page(i, *generate_list(generate_page_post, 12)))
            for i in range(60)
        ],
        "search_pages": [
            gen.landed(
                builders.search_page(
                    i,
                    gen.choice(search_queries),
                    *generate_list(generate_search_hit, 4),
                )
            )
            for i in range(250)
        ],
        "feature_pages": [
            gen.landed(
                builders.feature_page(i, *generate_list(generate_feature_record, 12))
            )
            for i in range(40)
        ],
        "tracks": catalog,
        "track_features": track_features + track_features[:5],
        "match_reviews": [
            {
                "review_id": i,
                "id_tweet": FIRST_ID + gen.randrange(270, 520),
                "id_track": gen.pick(gen.track_id(), None),
                "reviewed_at": at(),
            }
            for i in range(200)
        ],
        "stop_words": [
            {"word": word, "lang": lang}
            for word, lang in (("the", "en"), ("in", "en"), ("in", "de"))
        ],
    }
