"""Small synthetic input tables made up mostly of edge cases."""

import random
from datetime import date, datetime, time, timedelta

AS_OF = date(2018, 6, 25)
CATCH_ALL_CONTACT_ID = 7
CONTACT_IDS = [-(2**63), -5, 0, 2**63 - 1, *range(1, 300)]

# Boundary dates for seasons, windows and snapshots, and boundary offsets for response periods and years.
EDGE_CASE_DATES = [
    date(year, month, day)
    for year in (1969, 2013, 2014, 2015, 2016, 2017, 2018)
    for month, day in (
        (1, 1),
        (4, 26),
        (4, 30),
        (6, 1),
        (6, 25),
        (6, 30),
        (8, 31),
        (12, 31),
    )
]
EDGE_CASE_DAY_OFFSETS = [0, 0, 0, 1, -1, 30, 60, 61, -60, -61, 365, 366]

AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.1,
    0.2,
    -0.3,
    -1.0,
    0.004,
    2.0,
    10.0,
    10.0,
    19.99,
    25.0,
    25.0,
    -25.0,
    40.0,
    60.0,
    9e5,
]
ACT_TYPES = (
    ["DO"] * 8 + ["PA"] * 4 + ["do", "dO", "Pa", "DO ", " PA", "", "ÉV", "ßx", None]
)
PREFIXES = [
    "MR",
    "mr",
    "MME",
    "mLLe",
    "MMME",
    "AU",
    "DR",
    "NA",
    "na",
    "0",
    "ME",
    "MR ",
    "",
    None,
]
ZIP_CODES = [
    "75001",
    "01000",
    "01999",
    "7500",
    "75 01",
    "750011",
    "75001\n",
    "７５００１",
    "",
    None,
]
CAMPAIGNS = ["A", "B", "a", "É", "unlisted", "", None]

SCORECARDS = [
    ("current", "response", "intercept", -1.5),
    ("current", "response", "log1p_years_since_latest_donation", -0.7),
    ("current", "response", "log1p_average_do_amount", 0.0),
    ("current", "response", "num_donations", 0.11),
    ("current", "response", "is_female", 0.9),
    ("current", "response", "is_male", -0.9),
    ("current", "response", "pa_doner", -0.4),
    ("current", "response", "final_amount", 9.0),
    ("current", "response", "NUM_DONATIONS", 9.0),
    ("current", "amount", "intercept", 2.0),
    ("current", "amount", "log1p_max_summer_donation", 0.3),
    ('it\'s \\ "extreme" ${x}', "response", "max_overall_donation", -3.0),
    ('it\'s \\ "extreme" ${x}', "response", "num_solicitations", 19.0),
    ("overflowing", "amount", "max_overall_donation", 0.01),
    ("flat", "response", "intercept", -2.0),
    ("flat", "amount", "intercept", 3.0),
    ("nothing usable", "churn", "intercept", 1.0),
]

RAW_LINES = [
    "contact_id\tact_date\tamount\tact_type_id",
    "1\t2018-02-28\t25.00\tdo",
    "1\t2018-02-28\t25.00\tdo",
    " 007 \t 20160229 \t -3.5 \t é pa \r",
    "2\t\t\\N\tNA",
    "2\t\\N\t\t\r\r",
    "3\t2018-02-29\t1\tDO",
    "3\t18991231\t1\tDO",
    "3\t2018-0228\t1\tDO",
    "3\t9999-12-31\t1,5\tDO",
    "3\t1900-01-01\t1.\tDO",
    "3\t19000101\t1\n\tDO",
    "3\t19000101\t1234567890123\tDO",
    "1234567890123456789\t\t\t",
    "７\t\t\t",
    '"4"\t\t\t',
    "\t\t\t",
    "5\t\t",
    "5\t\t\t\t",
    "5;2018-01-01;1;DO",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return rows by table name, with a third of the history skewed to one contact and one heavily duplicated payment."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_contact_id() -> int:
        return (
            CATCH_ALL_CONTACT_ID if rng.random() < 1 / 3 else choice(CONTACT_IDS[:260])
        )

    def random_date() -> date | None:
        return (
            None
            if rng.random() < 0.05
            else choice(EDGE_CASE_DATES) + timedelta(choice(EDGE_CASE_DAY_OFFSETS))
        )

    def random_recorded_at(event_date: date | None) -> datetime:
        delay = timedelta(choice([0, 0, 1, 30, 31, 400, -9]))
        return datetime.combine(
            (event_date or AS_OF) + delay, choice([time.min, time.max])
        )

    def random_timestamp() -> datetime:
        return datetime(2018, choice([7, 8, 9]), 1)

    def random_contact_fields() -> tuple:
        return (
            choice(PREFIXES),
            choice(ZIP_CODES),
            choice(["TOWN", ' a "note"\twith\nbreaks ', None]),
            choice(["G1", None]),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 4)
        return rng.sample(rows, len(rows))

    def random_document_text() -> str | None:
        lines = [
            "Dear friend,",
            "Dear friend,\r",
            "Dear friend,\r\r",
            "dear friend, ",
            "",
            "\r",
            " \t\r",
            "\u00a0",
        ]
        lines += ["é", "e\u0301", "a\u2028b\rc", "\U0001f600"]
        return (
            None
            if rng.random() < 0.1
            else "\n".join(rng.choices(lines, k=rng.randrange(9)))
        )

    def random_dates(count: int) -> list[date | None]:
        return [random_date() for _ in range(count)]

    acts = [(0, 11, date(2017, 6, 1), 15.0, "DO", "A", datetime(2018, 4, 1))] + [
        (
            act_id,
            random_contact_id(),
            act_date,
            choice(AMOUNTS),
            choice(ACT_TYPES),
            choice(CAMPAIGNS),
            random_recorded_at(act_date),
        )
        for act_id, act_date in enumerate(random_dates(2400), start=1)
    ]
    corrections = [
        (correction_id, rng.randrange(-20, 400), random_timestamp(), rng.random() < 0.1)
        + tuple(
            choice([None, value])
            for value in (
                random_contact_id(),
                random_date(),
                choice(AMOUNTS),
                choice(ACT_TYPES),
            )
        )
        for correction_id in range(700)
    ]
    update_contact_ids = [*CONTACT_IDS, 900, 901]
    updates = [
        (
            update_id,
            choice(update_contact_ids),
            random_timestamp(),
            rng.random() < 0.3,
            *random_contact_fields(),
        )
        for update_id in range(400)
    ]
    launched_campaigns = [("A", date(2016, 6, 1), "letter"), ("B", date(2017, 6, 1))]
    return {
        "cohort": [
            (
                contact_id,
                choice([0, 0, 0, 1, 1, 1, 1, 2]),
                choice([0, 0, 0, 0, 1, 1, 2, None]),
                choice(AMOUNTS),
            )
            for contact_id in CONTACT_IDS[:240] + CONTACT_IDS[270:]
        ],
        "contacts": [
            (contact_id, *random_contact_fields())
            for contact_id in rng.sample(CONTACT_IDS, 280)
        ],
        "acts": add_duplicates(acts),
        "actions": add_duplicates(
            [
                (
                    random_contact_id(),
                    action_date,
                    choice(CAMPAIGNS),
                    random_recorded_at(action_date),
                )
                for action_date in random_dates(3000)
            ]
        ),
        "campaigns": [*launched_campaigns, ("a",), ("É",), ("",), ("never sent",)],
        "scorecards": SCORECARDS,
        "contact_updates": add_duplicates(updates),
        "act_corrections": add_duplicates(corrections),
        "act_import_lines": [
            (line_number, "made_up.tsv", line)
            for line_number, line in enumerate(RAW_LINES)
        ],
        "document_versions": add_duplicates(
            [
                (doc_id, version, random_document_text())
                for doc_id in range(150)
                for version in (1, 2, 3)
                if rng.random() < 0.85
            ]
        ),
    }
