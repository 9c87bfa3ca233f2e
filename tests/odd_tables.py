"""Generate small input tables with edge-case values, ties, duplicates and hot keys.

All data is synthetic, and the malformed documents and numbers are intentional.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from hirelake.sources.dataset import SCHEMAS
from tests.support import create_arrow_table, make_timestamp, make_response_body

PHRASES = (
    "Python|SQL|sql server|NoSQL|JavaScript|Java8|go|engineer|Azure Data Lake|AWS Glue ETL|CI/CD|"
    "GitLab CI/CD|REST APIs|bronze|silver|gold|Kafka|HİVE|Kafka|PostgreSQL|C++|.NET|"
    "Café|CAFÉ|3-5 years|3–5 years of experience|10+ years|at least 7 years|entry-level|"
    "new grads|2.5 years in a similar role|MS|B.A.|degree|Master’s degree|GraphDB|GED"
).split("|")
SEPARATORS = [
    " ",
    " ",
    ", ",
    ", ",
    " and ",
    "",
    "_",
    "\n",
    "\r\n",
    " ",
    "\xa0",
    "é",
    "𝐀",
    "🚀",
]
PROSE = [
    "Three YEARS of grit, 5\xa0yrs in, 7 years abroad. SQL, Zorbix and Kafka",
    "<b>12 years abroad</b>&nbsp;Python or ZORBIX, , and 🚀; éight years_ago",
]
NAMES = [
    None,
    "",
    " ",
    "Acme",
    "Acme",
    "Acme",
    "ACME ",
    "Écho",
    "écho",
    "￿",
    "𝐀",
    "All",
]
PERIODS = [
    None,
    "",
    "YEAR",
    "YEAR",
    "year",
    "Month",
    "WEEK",
    "day",
    "HOUR",
    "HOUR ",
    "BIWEEKLY",
]
SALARIES = [
    None,
    0.0,
    -0.0,
    -1.0,
    1.005,
    33.335,
    50.0,
    5e4,
    5e4,
    90_000.5,
    1e9,
    float("inf"),
]
SALARY_TEXTS = [
    None,
    "",
    "n/a",
    "90k",
    "1f",
    "0x1p3",
    "NaN",
    "1e999",
    " 70\t",
    "-0",
    ".5",
    "5.E1",
]
FLAG_TEXTS = [None, "", "true", "false", "T", " no ", "1", "0", "hybrid", "\xa0y"]
EPOCH_TEXTS = [
    None,
    "",
    "0",
    "-1",
    "+5",
    " 1759700000",
    "1759700000000",
    "1.5",
    "253402300799",
]
BAD_BODIES = [
    None,
    "",
    " \r\n",
    "<html>",
    '{"data": {"jobs": [{"job_id": "cut"}, {',
    "5",
    "null",
]
JOBLESS_BODIES = [
    "{}",
    '{"data": null}',
    '{"data": [1]}',
    '{"data": {"jobs": {"job_id": "x"}}}',
]


def generate_tables(seed):
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_job_id():
        return (
            "hot"
            if rng.random() < 1 / 3
            else choice([None, "", " 1", *map(str, range(40))])
        )

    def make_fetch_time():
        # Whole days often hit ties and exact window boundaries; the offsets fall just off them.
        return make_timestamp(
            days=rng.randrange(45),
            microseconds=choice([0, 0, 0, 1, -1, 40_000_000_000]),
        )

    def make_common_fields():
        text = "".join(
            choice(PHRASES) + choice(SEPARATORS) for _ in range(rng.randrange(25))
        )
        return {
            "job_title": choice(
                [None, "", "Data Engineer", " data engineer", "Go Developer (SQL)"]
            ),
            "employer_name": choice(NAMES),
            "job_description": choice([None, " ", text, text, text, text]),
        }

    def make_job_version():
        return {
            **make_common_fields(),
            "job_employment_type": choice(NAMES),
            "job_is_remote": choice(FLAG_TEXTS),
            "job_city": choice(NAMES[:6]),
            "job_state": choice(NAMES),
            "job_min_salary": choice(SALARY_TEXTS + ["0", "60", "70", "1e12"] * 4),
            "job_max_salary": choice(SALARY_TEXTS + ["60", "80.125"] * 8),
            "job_salary_period": choice(PERIODS),
            "job_posted_at_timestamp": choice(EPOCH_TEXTS),
            "job_publisher": choice(NAMES),
            "job_apply_link": choice([None, "", "a", "b", "c"]),
        }

    versions = [make_job_version() for _ in range(40)]

    def make_raw_job():
        return {
            **choice([versions[0], choice(versions), choice(versions)]),
            "job_id": make_job_id(),
        }

    def make_feed_record(index):
        fetched_at = make_fetch_time()
        delay = timedelta(seconds=choice([-0.5, 0, 3600, 3600.5, 3601, 90_000]))
        timestamps = {"fetched_at": fetched_at, "landed_at": fetched_at + delay}
        return {"record_id": index - 100, **timestamps, **make_raw_job()}

    def make_api_response(index):
        typed_job = {
            **make_raw_job(),
            "job_is_remote": True,
            "job_min_salary": 12.5,
            "extra": [{}],
        }
        jobs = [
            choice([make_raw_job(), make_raw_job(), typed_job, None, {}])
            for _ in range(rng.randrange(9))
        ]
        valid_body = make_response_body(
            *jobs, indent=choice([None, 2]), ensure_ascii=choice([True, False])
        )
        mixed_body = make_response_body(
            7, '{"job_id": "quoted"}', [make_raw_job()], *jobs
        )
        return {
            "response_id": f"{choice('aBé')}{index}",
            "fetched_at": make_timestamp(
                days=rng.randrange(6), microseconds=choice([0, -1])
            ),
            "status": choice([None, 399, 400, 429, 599, 600, 200, 200, 200, 200, 200]),
            "body": choice(
                [
                    *[valid_body] * 4,
                    mixed_body,
                    f"{valid_body}]",
                    choice(BAD_BODIES),
                    choice(JOBLESS_BODIES),
                ]
            ),
        }

    def make_posting(job_id):
        ages_in_days = [0, 1, 89, 90, 91, 180, 181, 364, 365, rng.randrange(400)]
        edge_case_dates = [
            None,
            datetime(1970, 1, 1, tzinfo=UTC),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
        ]
        return {
            **make_common_fields(),
            "job_id": job_id,
            "employment_type": choice(NAMES[:5]),
            "is_remote": choice([None, True, False]),
            "city": choice(NAMES[:6]),
            "state": choice(NAMES),
            "min_salary": choice([*SALARIES, float("nan")]),
            "max_salary": choice(SALARIES),
            "salary_period": choice(PERIODS),
            "posted_at": choice(
                [
                    choice(edge_case_dates),
                    *[make_timestamp(days=-choice(ages_in_days))] * 5,
                ]
            ),
            "publisher": choice(NAMES),
            "apply_link": choice([None, "", *map(str, range(150))]),
            "_ingested_at": make_timestamp(days=-choice([0, 5, 40])),
        }

    overrides = {
        "state": "Acme",
        "city": " ",
        "min_salary": 1,
        "max_salary": 1,
        "salary_period": "DAY",
    }
    same_city_postings = [
        {**make_posting(f"town {index}"), **overrides, "job_description": text}
        for index, text in enumerate(PROSE * 3)
    ]
    versions[1] |= {f"job_{name}": str(value) for name, value in overrides.items()}
    versions[1] |= {"job_min_salary": "1e12", "job_max_salary": None}

    def add_duplicates(records):
        with_duplicates = [
            *records,
            *rng.choices(records, k=20),
            *[records[0]] * (len(records) // 2),
        ]
        return rng.sample(with_duplicates, len(with_duplicates))

    terms = [
        None,
        " ",
        "c++",
        " C++ ",
        ".net",
        "café",
        "CAFÉ",
        "sql",
        "sql server",
        "🚀",
        "a",
        "(",
    ]
    skills = [None, "SQL", "A", ""]
    flags = [None, True, False]
    states = [
        None,
        [],
        [None],
        ["Acme"],
        ["Acme", "Acme", None, ""],
        ["acme"],
        ["𝐀", "￿"],
    ]
    return {
        "api_responses": add_duplicates(
            [make_api_response(index) for index in range(90)]
        ),
        "posting_feed": add_duplicates(
            [make_feed_record(index) for index in range(300)]
        ),
        "job_postings": [
            *map(make_posting, ["", "hot", *map(str, range(20, 260))]),
            *same_city_postings,
        ],
        "skill_aliases": [
            (n, choice(skills), choice(terms), choice(flags)) for n in range(30)
        ],
        "dashboard_choices": [
            (n, choice([None, -1, 7, 99]), s) for n, s in enumerate(states)
        ],
    }


def write(directory, tables):
    """Write all five tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)
