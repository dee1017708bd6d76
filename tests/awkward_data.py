"""A small dataset with a high density of edge cases.

All data, including the malformed XML, is synthetic. Values have low cardinality, so ties,
duplicates, nulls and cycles are common, and one hot key accounts for a third of each larger table.
"""

import random
from decimal import Decimal

from tests.support import day

BATCHES = [-2, 0, 3, 4, 17]
NAMES = [
    None,
    "",
    " ",
    "Ames, Bo",
    "AMES, BO",
    " Ames, Bo ",
    "Zoë, \N{GRINNING FACE}",
    "Zoë, Ｚ",
]
DEPARTMENT_LINES = [
    "id,name",
    "1,Maths",
    "1,Maths",
    "2,Art",
    "2,Art (evening)",
    "003,Law,extra",
    "+4,",
    "5",
    "-1,Left",
    " 6,Padded",
    '7,"Quoted, name"',
    "2147483648,Too big",
    "８,Wide",
    "",
    "# note",
]
ID_ATTRIBUTES = [
    "",
    ' id=""',
    ' id=" s1"',
    " id='S1'",
    ' id="a&amp;b>c/>"',
    ' ID="s2"',
    " id=\"a ID='b'\"",
    '\r\n mode="day"\tid = "s3" ',
]
CHILDREN = [
    "<name>Ames, Bo</name>",
    "<name> D&apos;Arc &#233;&#x1F600;\r\n</name>",
    "<name><![CDATA[<Name> & co]]></name>",
    "<name>a<!-- note -->b</name>",
    "<name/>",
    "<name>A<b>n<name/></b>n</name>",
    '<name>Ann ID="7" > Bo</name>',
    "<Name>Other field</Name>",
    "<fullname>Bo Ames</fullname>",
    "<department>1</department>",
    "<department>2</department>",
    "<department>\n +03\t</department>",
    '<department kind="main">5</department>',
    "<department>99</department>",
    "<department>1.0</department>",
    "<department>9223372036854775808</department>",
    "<department> </department>",
    "<credits>12</credits>",
    "<average>-.5e3</average>",
    "<average>2</average>",
    "<studentship/>",
    "<contact><name>Not the name</name></contact>",
    "\r\n  ",
]
BROKEN_CHILDREN = [
    "<name>A & B</name>",
    "<name>open",
    "<name>&nbsp;</name>",
    "<a><b></a></b>",
    "</student >",
]
FILE_NAMES = [
    "_hidden",
    ".dot",
    "a b+c%20",
    "sub/dir",
    "ü*[x]{y}:z",
    "7@at",
    "packed.gz",
    "%%x",
    "名簿" * 60 + ".xml",
]


def generate_edge_case_tables(seed=1):
    """Generate every table except ``job_files``, each as a list of tuples."""
    rng = random.Random(seed)
    return {
        **_generate_student_tables(rng),
        **_generate_customer_tables(rng),
        **_generate_suite_tables(rng),
    }


def _skewed_choice(rng, hot_key, other_keys):
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _random_list(rng, make_element):
    """Generate a list that may be null, be empty or contain nulls."""
    length = rng.choice([None, 0, 1, 2])
    return (
        None
        if length is None
        else [make_element() if rng.random() < 0.8 else None for _ in range(length)]
    )


def _generate_xml_document(rng):
    def make_record():
        attributes = rng.choice(
            [*ID_ATTRIBUTES, *(f' id="s{rng.randrange(60)}"' for _ in range(9))]
        )
        if rng.random() < 0.1:
            return f"<student{attributes}/>"
        children = rng.choices(CHILDREN, k=rng.randrange(5)) + rng.sample(
            BROKEN_CHILDREN, rng.random() < 0.1
        )
        return f"<student{attributes}>{''.join(children)}{'</student>' if rng.random() < 0.97 else ''}"

    body = "\n".join(make_record() for _ in range(rng.choice([0, 1, 2, 25])))
    suffix = rng.choice(
        ["</students>\n"] * 4
        + ['<student id="cut"><department>1</department>', "<student id", ""]
    )
    return f'<?xml version="1.0"?>\n<students>{body}{suffix}'


def _generate_student_tables(rng):
    ids = [None, "", " ", "S1", "s1 ", "É", "é", *(f"s{i}" for i in range(70))]
    valid_xml = '<student id="s5"><name>N</name><department>1</department></student>'
    documents = [
        "",
        "",
        valid_xml,
        valid_xml.replace("name", "fullname"),
        *(_generate_xml_document(rng) for _ in range(32)),
    ]
    documents += rng.choices(documents, k=6)
    rng.shuffle(documents)
    files = list(zip([*FILE_NAMES, *(f"f{i}.xml" for i in range(100))], documents))

    def make_course():
        marks = _random_list(rng, lambda: rng.choice([0, 50, 2**31 - 1]))
        return (
            rng.choice([None, "A", "a", "B"]),
            rng.choice([None, "spring"]),
            rng.randrange(3),
            None,
            marks,
        )

    def make_change(change_id):
        address = rng.choice([None, (None, None), ("Town", "007")])
        return (
            change_id,
            rng.choice(BATCHES),
            rng.choice(
                [
                    None,
                    *(
                        day(offset, hours=hour)
                        for offset in range(6)
                        for hour in (0, 23)
                    ),
                ]
            ),
            _skewed_choice(rng, "s0", [*ids, *(f"new{i}" for i in range(30))]),
            rng.choice([None, -1, 1, 2, 3, 4, 5, 6, 7, 99, 2**31, 2**32 + 1]),
            rng.choice(NAMES),
            rng.choice(
                [None, ("a@example.invalid", address, _random_list(rng, lambda: "555"))]
            ),
            _random_list(rng, make_course),
            _random_list(rng, lambda: _random_list(rng, lambda: rng.randrange(8, 11))),
        )

    changes = [make_change(change_id) for change_id in range(-5, 360)]
    rejected_change = (999, 9, day(1), "s1", 99, "x", None, None, None)
    return {
        "department_lines": list(enumerate(DEPARTMENT_LINES)),
        "students": [
            (
                _skewed_choice(rng, "s0", ids),
                rng.choice(NAMES),
                rng.choice([None, "", "Maths", "maths", "Art"]),
            )
            for _ in range(400)
        ]
        + [("s1", "Last", "Closed"), ("untouched", None, None)],
        "student_changes": [*changes, *rng.choices(changes, k=40), rejected_change],
        "student_returns": [change[:6] for change in changes],
        "student_exports": files[:25],
        "student_deltas": [
            (
                name,
                rng.choice(BATCHES),
                day(rng.randrange(4), microseconds=rng.randrange(2)),
                text,
            )
            for name, text in files
        ],
    }


def _generate_customer_tables(rng):
    keys = [None, "", " ", "0", "00", "07", " 8", "x9", "0070 ", *map(str, range(60))]
    duns_numbers = [None, "", "  ", " 1", "01", *map(str, range(1, 70))]
    codes = [None, "", " ", "A", "a", "B", "C", "D"]
    revenues = [
        None,
        Decimal(0),
        Decimal("-3.50"),
        Decimal("10.01"),
        Decimal("999999999999.99"),
    ]

    def make_load_time():
        return day(rng.choice([2, 30, 37, 40]))

    def make_entity():
        duns = rng.choice(duns_numbers)
        ownership_path = (
            f"D-{rng.choice(duns_numbers)}>{rng.choice(duns_numbers)} | {duns}"
        )
        lineage = rng.choice([None, "", "none", "１２"] + [ownership_path] * 6)
        return (
            rng.choice([None, -1, *range(90)]),
            rng.choice([None, " ", "XA", "XB"]),
            duns,
            lineage,
            make_load_time(),
        )

    def make_profile():
        headquarters = rng.choice(duns_numbers)
        parent = (
            rng.choice(duns_numbers)
            if rng.random() < 0.05
            else rng.choice([None, "", headquarters])
        )
        profile_type = rng.choice([None, "SITE"])
        return (
            _skewed_choice(rng, "7", keys),
            profile_type,
            headquarters,
            parent,
            rng.choice(revenues),
            rng.choice(codes),
            make_load_time(),
        )

    cyclic_entities = [
        (None, None, str(900 + i), str(900 + (i + 1) % 5), day(2)) for i in range(7)
    ]
    return {
        "business_profiles": [make_profile() for _ in range(450)],
        "legal_entities": [make_entity() for _ in range(90)]
        + cyclic_entities
        + [(7, "XA", "", "none", day(2))] * 2,
        "named_accounts": [
            (
                rng.choice([*keys, "007", "70", "X9", "000"]),
                rng.choice(duns_numbers[:9]),
                rng.choice(codes),
                make_load_time(),
            )
            for _ in range(80)
        ],
        "hierarchy_details": [
            (
                None,
                rng.choice(codes[:6]),
                rng.choice([None, "Small", "small", "Small "]),
            )
            for _ in range(40)
        ]
        + [("1", "C", "Only"), ("1", "D", None), ("1", "OLD", "Retired")],
    }


def _generate_suite_tables(rng):
    def make_result(case_ids, day_offsets):
        expected, actual = rng.choice(
            [("ok", "ok")] * 9
            + [("ok", "OK"), ("ok", "ok "), (None, None), ("ok", None)]
        )
        run_time = day(
            rng.choice(day_offsets),
            hours=rng.choice([0, 23]),
            microseconds=rng.randrange(2),
        )
        count = rng.choice([None, 0, 10, 15, 16, -10, 2**31 - 1])
        return (
            _skewed_choice(rng, "hot", case_ids),
            None,
            count,
            expected,
            actual,
            run_time if rng.random() < 0.95 else None,
        )

    case_ids = [None, "", *(f"T{i}" for i in range(30))]
    history = [
        make_result(case_ids, [0, 1, 2, 6, 7, 8, 20, 29, 30, 31, 35])
        for _ in range(450)
    ]
    constant_results = [
        ("flat", "s", 5, "ok", "ok", day(offset)) for offset in range(3)
    ]
    return {
        "suite_history": history + history[:50] + constant_results,
        "suite_results": [make_result([*case_ids, "new"], [35, 44]) for _ in range(60)],
    }
