"""Generators for small input tables of mostly edge cases. All malformed data is synthetic."""

import csv
import io
import json
import math
import random
import unicodedata

from courseloom.ingest.header import COLUMNS_BY_HEADER
from tests.support import make_timestamp, course, course_id

COURSES = 150

BLANK_VALUES = [None, "", " ", "\t", "\u00a0", "\u3000\ufeff"]
LANGUAGES = ["English"] * 12 + [
    "Greek",
    " English ",
    "ENGLISH",
    "\tEnglish",
    "unknown",
    *BLANK_VALUES,
]
LEVELS = [
    "Advanced Beginner",
    "intermediate",
    "ADVANCED",
    "All Levels",
    "Unknown",
    "UNKNOWN",
    *BLANK_VALUES,
]
KEYWORDS = [
    *[
        "Data",
        "data",
        " Data",
        "apple",
        "Apple",
        "eagle",
        "Éclair",
        "Zebra",
        "3D",
        "a-b",
        "a b",
    ],
    *["unknown", "Unknown", "UNKNOWN", "-", *BLANK_VALUES],
]
SOURCES = [
    *[{"name": "Market CSV", "url": "https://www.market.example"}] * 5,
    *[{"name": "Campus CSV", "url": "https://www.campus.example"}] * 3,
    {"name": " market csv\u00a0", "url": " "},
    {"name": "", "url": None},
    {"name": None, "url": "https://hand.example"},
    None,
]
EDGE_CASE_WORDS = [
    *[
        "Café",
        unicodedata.normalize("NFD", "café"),
        "한글",
        unicodedata.normalize("NFD", "한글"),
    ],
    *[
        "Εισαγωγή",
        "ガイド",
        "C++",
        "a_b",
        "the",
        "of",
        "Courses",
        "course",
        "🎓",
        "x",
        "\n",
        '"q"',
    ],
]
DATE_STRINGS = [
    *[
        "2021-03-04",
        "2021-03-14T02:30:00",
        "2021-03-04 05:06:07.8",
        "2021-03-04T05:06:07.123Z",
    ],
    *[
        "2021-03-04T05:06:07-05:30",
        "3/4/2021",
        "12/31/2024",
        "March 4, 2021",
        "May 09, 1969",
    ],
    *[
        "2023-02-30",
        "13/1/2021",
        "February 30, 2021",
        "Mar 4, 2021",
        "2021-03-04T24:00:00",
        "2021",
    ],
    *[
        "2021-3-4",
        "2021-03-04T05:06:07.1234",
        "2021-03-04Z",
        "12:30",
        "nan",
        "-",
        "",
        None,
    ],
]
SEARCH_QUERIES = [
    *[
        "topic0word1",
        "TOPIC0word1 topic0word1 common2",
        "common1 -common2",
        "-common1",
        "the of",
    ],
    *[
        '"common1 common2"',
        '"common1',
        'common3 "" "the"',
        'common1 -"common2"',
        "common1-common2",
    ],
    *[
        "cafe",
        "CAFÉ\u3000-한글",
        "한글",
        "εισαγωγη",
        "カイト",
        "courses",
        "c++",
        '"a b" data',
        "absent",
    ],
    *[
        "common1 -common1",
        ' "Data" ',
        '"common1"-common4',
        " ",
        "???",
        "",
        "",
        None,
        None,
        None,
    ],
]
MISSPELLED_QUERIES = [
    "topic",
    "Topic0wrd1 -comon",
    '"comon1" comon1 -comon1',
    "ΕΙΣΑΓΏ 한",
]
NUMERIC_STRINGS = [
    "1",
    "2",
    " 2 ",
    "3",
    "07",
    "0",
    "-0",
    "-1",
    "2.5",
    "x",
    "2\n",
    "",
    None,
    None,
]
NUMERIC_STRINGS += ["60", "999999999", "1000000000"]


def generate_edge_case_tables():
    rng = random.Random(7)
    records = [_generate_header_record(rng, i) for i in range(240)]
    return {
        "courses": _generate_courses(rng),
        "header_feed": records,
        "header_files": _generate_header_files(rng, records),
        "positional_feed": _generate_positional_lines(rng),
        "sync_requests": _add_duplicates(
            rng, [_generate_sync_request(rng, i) for i in range(40)]
        ),
        "course_submissions": _add_duplicates(rng, _generate_submissions(rng)),
        "browse_requests": [
            *_add_duplicates(
                rng, [_generate_browse_request(rng, i) for i in range(300)]
            ),
            *(
                {"request_id": i, "requested_at": make_timestamp(), "q": q}
                for i, q in enumerate(MISSPELLED_QUERIES, 300)
            ),
        ],
        "course_requests": _add_duplicates(
            rng, [_generate_lookup_request(rng, i) for i in range(200)]
        ),
        "stored_neighbours": _lists(rng),
        "allowed_labels": [
            *({"label": label, "facet": "language"} for label in ("English", "Greek")),
            *(
                {"label": label, "facet": "level"}
                for label in ("Mixed", "Beginner Level")
            ),
        ],
        "stop_words": [{"word": word} for word in ("the", "of", "a")],
        "word_stems": [
            {"word": "courses", "stem": "course"},
            {"word": "course", "stem": "cours"},
        ],
        "embeddings": _generate_embeddings(rng),
    }


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 8)


def _generate_text(rng):
    topic = rng.randrange(6)
    words = [
        f"topic{topic}word{rng.randrange(12)}" for _ in range(rng.randrange(3, 12))
    ]
    words += [f"common{rng.randrange(8)}" for _ in range(5)] + rng.choices(
        EDGE_CASE_WORDS, k=3
    )
    return " ".join(rng.sample(words, len(words)))


def _generate_courses(rng):
    duplicate_text, courses = _generate_text(rng), []
    for i in range(COURSES):
        site = rng.choice(["market", "campus"])
        text = rng.choice(
            [_generate_text(rng)] * 9
            + ["\t" + _generate_text(rng), "the " * 30, "No description"]
        )
        fields = {
            "title": rng.choice(
                [f"Course {i}", " Padded ", "Untitled course", *BLANK_VALUES[:3]]
            ),
            "short_description": rng.choice([text] * 12 + [None]),
            "keywords": rng.choice([None, [], *[rng.choices(KEYWORDS, k=4)] * 5]),
            "language": rng.choice(LANGUAGES),
            "level": rng.choice(LEVELS) if i < 110 else None,
            "source": rng.choice(SOURCES),
            "access_link": rng.choice(
                [f"https://www.{site}.example/course/{i % 30}"] * 8 + BLANK_VALUES[:3]
            ),
            "external_id": rng.choice([str(i % 25)] * 6 + ["", None]),
            "last_updated": rng.choice(
                [
                    None,
                    make_timestamp(days=-i, microseconds=999_999),
                    make_timestamp(days=-30_000),
                ]
            ),
            "created_at": rng.choice(
                [
                    None,
                    make_timestamp(),
                    make_timestamp(days=-31),
                    make_timestamp(days=-i),
                ]
            ),
            "updated_at": rng.choice(
                [None, make_timestamp(days=-61), *[make_timestamp(days=-200)] * 8]
            ),
        }
        if i % 3 == 0:
            suffix = rng.choice(["", "", f" only{i}", f" common{i % 8}"])
            fields |= {
                "short_description": duplicate_text + suffix,
                "keywords": [],
                "language": "English",
            }
        courses.append(course(i, **fields))
    courses[1]["keywords"] = [f"private{i}" for i in range(12)] + ["Data"]
    return courses


def _corrupt_value(rng, value):
    if value is None or rng.random() < 0.7:
        return value
    return rng.choice(
        [f'"{value}"', f"\ufeff {value}\u00a0", f' ""{value} "\n', '" "', "-", ""]
    )


def _generate_header_record(rng, record_id):
    path = f"/course/{rng.randrange(40)}"
    urls = [path, f"{path}/?a=1#b", f"www.market.example{path}//"]
    urls += [f"{path} #x", "?x", "/", None]
    values = {
        "id": str(rng.randrange(30)),
        "title": rng.choice(["Title, with comma", 'Said "so"', None]),
        "headline": rng.choice(["Back\\slash", None]),
        "description": rng.choice([_generate_text(rng), "Two\r\n\r\nlines", None]),
        "course_url": rng.choice(urls),
        **{name: rng.choice(KEYWORDS) for name in ("category", "subcategory", "topic")},
        "language": rng.choice(LANGUAGES),
        "level": rng.choice(LEVELS),
        "last_update_date": rng.choice(DATE_STRINGS),
        "published_time": rng.choice(DATE_STRINGS),
    }
    values = {name: _corrupt_value(rng, value) for name, value in values.items()}
    if record_id % 3 == 0:
        values = dict.fromkeys(values) | {
            "course_url": "/draft/",
            "title": rng.choice("aaab"),
        }
    delivery_id = rng.randrange(8)
    delivery_metadata = {
        "delivery_id": delivery_id,
        "received_at": make_timestamp(minutes=-40 * (delivery_id % 5)),
    }
    return {"record_id": record_id, **delivery_metadata, **values}


def _generate_header_files(rng, records):
    contents = [
        "",
        "\ufeff",
        "title,course_url\n",
        '\n\r\nTitle,title\n""\n \nx,y,surplus\na\rb',
    ]
    for _ in range(8):
        headers = [
            "course_url",
            *rng.sample(sorted(set(COLUMNS_BY_HEADER) - {"course_url"}), 8),
        ]
        rng.shuffle(headers)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow([*headers, "price"])
        for record in rng.choices(records, k=12):
            fields = [record[COLUMNS_BY_HEADER[header]] for header in headers]
            writer.writerow(
                rng.choice([fields, fields, fields[:4], [*fields, 1, 2], []])
            )
        contents.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    return [
        {
            "file_id": file_id,
            "file_name": "a.csv",
            "received_at": make_timestamp(days=-file_id % 3),
            "content": text,
        }
        for file_id, text in enumerate(contents)
    ]


def _generate_positional_lines(rng):
    lines = [
        "",
        "\ufeff \r",
        ",,",
        '"',
        '"a,b",c',
        'a,""b,c"",d',
        '"""',
        ",".join("abcdefghijkl"),
    ]
    for _ in range(120):
        link = rng.choice(
            [f"https://www.campus.example/course/{rng.randrange(40)}"] * 8 + [" - "]
        )
        fields = [
            link,
            rng.choice(["Title", "-", '"A, ""B"""']),
            rng.choice(["Data", "unknown"]),
        ]
        fields += ["kind", "img", rng.choice(["Data", " Unknown", ""]), "True"]
        fields += [
            rng.choice(['"one, two"', "one, two", "1,2,3,4,5", '"unclosed', "-"]),
            "Greek",
        ]
        fields += [
            rng.choice([" English", "english"]),
            rng.choice(["Mixed", "x"]),
            "Beginner Level",
        ]
        fields += [
            "4.5",
            f'"{rng.choice(DATE_STRINGS)}"' + rng.choice(["", ";;", " ;x"]),
        ]
        line = ",".join(fields[: rng.choice([11, 12, 14, 14, 14])])
        lines.append(rng.choice([line, line, f'"{line}";;\r', f"\ufeff{line} "]))
    delivery_ids = [9, 9] + [rng.randrange(5) for _ in lines[2:]]
    return [
        {
            "line_id": line_id,
            "delivery_id": delivery_id,
            "received_at": make_timestamp(hours=-delivery_id % 3),
            "line": line,
        }
        for line_id, (delivery_id, line) in enumerate(zip(delivery_ids, lines))
    ]


def _generate_sync_request(rng, sync_id):
    return {
        "sync_id": sync_id,
        "requested_at": rng.choice(
            [
                make_timestamp(),
                make_timestamp(hours=24),
                make_timestamp(hours=24, microseconds=1),
                make_timestamp(hours=-1),
            ]
        ),
        "feed_name": rng.choice(
            ["market", "Market", "CAMPUS", "campus", " market", "x", None]
        ),
        "delivery_id": rng.choice([0, 0, 1, 2, 3, 9, 77, None]),
    }


def _generate_submissions(rng):
    bodies = [None, "", "null", "[]", "[{}]", "{}", " {} ", "{} x", "{}{}"]
    bodies += ["{},{}", "{'title':1}", "7"]
    bodies += [
        '{"title": "cut',
        '{"title": "bad \\q"}',
        '{"source": null}',
        '{"source": []}',
    ]
    for _ in range(110):
        body = {
            "title": " Title ",
            "shortDescription": _generate_text(rng) + " unseen",
            "keywords": rng.choice([[" a", None, "a"], "lone", None, []]),
            "language": rng.choice(["English", "ENGLISH", "Greek"]),
            "level": rng.choice(["Mixed", 3, True, "{}"]),
            "source": rng.choice(
                [*SOURCES[:9], {}, {"name": 5, "url": None}, "Market CSV"]
            ),
            "accessLink": f"https://www.market.example/course/{rng.randrange(60)} ",
            "externalId": rng.choice([" 1 ", None]),
            "lastUpdated": rng.choice(DATE_STRINGS[:9] * 4 + DATE_STRINGS + [20210304]),
            "rating": {"stars": [5]},
        }
        field = rng.choice(
            ["title", "shortDescription", "language", "level", "accessLink"]
        )
        body[field] = rng.choice([body[field]] * 20 + [None, "\u3000", [], {"a": 1}])
        body.pop(rng.choice([*body, *"nothing to drop"]), None)
        bodies.append(json.dumps(body, ensure_ascii=rng.random() < 0.5))
    return [
        {
            "submission_id": submission_id,
            "submitted_at": make_timestamp(hours=rng.randrange(4)),
            "body": body,
        }
        for submission_id, body in enumerate(bodies)
    ]


def _generate_browse_request(rng, request_id):
    unset_values = [None] * 5 + [""]
    return {
        "request_id": request_id,
        "requested_at": make_timestamp(),
        "q": rng.choice(SEARCH_QUERIES),
        "language": rng.choice([*unset_values, "English", "English", " "]),
        "level": rng.choice([*unset_values * 3, "intermediate", "advanced"]),
        "source_name": rng.choice([*unset_values, "Market CSV"]),
        "category": rng.choice([*unset_values * 2, "Data", " Data"]),
        "page": rng.choice(NUMERIC_STRINGS),
        "page_limit": rng.choice(NUMERIC_STRINGS),
    }


def _generate_lookup_request(rng, request_id):
    valid_id = course_id(
        rng.choice([10, 10, rng.randrange(COURSES + 10), rng.randrange(COURSES)])
    )
    return {
        "request_id": request_id,
        "requested_at": make_timestamp(
            days=rng.randrange(2), microseconds=rng.choice([-1, 0])
        ),
        "route": rng.choice(["detail", "similar"]),
        "course_id": rng.choice(
            [valid_id] * 9 + [valid_id.upper(), valid_id + "\n", valid_id[1:], None]
        ),
        "list_limit": rng.choice(NUMERIC_STRINGS),
    }


def _lists(rng):
    """Generate neighbour lists forming a hub among the first courses and a chain through the rest."""
    candidate_ids = [course_id(i) for i in [*range(100), *[10] * 30, 900, 901]] + [
        None
    ] * 4
    scores = [0.9, 0.9, 0.5, 0.3, 0.29999, None, math.nan]
    neighbours = {}
    for i in [*range(0, 100, 2), 1, 7, 900, COURSES + 1]:
        size = 60 if i == 10 else rng.choice([0, 1, 1, 2, 2, 4, 12])
        neighbours[i] = rng.choices(candidate_ids, k=size), rng.choices(
            scores, k=rng.choice([size, size, 3])
        )
    neighbours |= {
        3: (None, None),
        5: ([course_id(5)] * 2, None),
        9: ([course_id(109)], [0.4]),
    }
    neighbours |= {i: ([course_id(i + 1)], [0.5]) for i in range(109, COURSES)}
    return [
        {"course_id": course_id(i), "similar_ids": ids, "scores": values}
        for i, (ids, values) in neighbours.items()
    ]


def _generate_embeddings(rng):
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0],
    ]
    vectors += [[1.0, 2.0, 3.0, 4.0]] * 24 + [[2.0, 4.0, 6.0, 8.0], [1.0, 0.5]]
    vectors += [[rng.gauss(0, 1) for _ in range(4)] for _ in range(50)]
    return [
        {"vec_id": vec_id, "embedding": vector, "label": rng.choice([0, 0, 0, 1, None])}
        for vec_id, vector in enumerate(vectors)
    ]
