"""Tests for reading XML, delimited text, column lists and SQL files. All malformed input is synthetic."""

import gzip
import itertools
import random
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, spark_partition_id

from tablewright.functions.names import quote_identifier, quote_literal
from tablewright.functions.xml import (
    escape_xml,
    is_well_formed,
    is_valid_xml_text,
    parse_record_fields,
)
from tablewright.runtime.session import create_local_dataframe, using_settings
from tablewright.sources.column_list import read_column_list
from tablewright.sources.delimited import ensure_delimited_table
from tablewright.sources.landing import land_files
from tablewright.sources.sql_files import SqlFile, read_sql_files, split_statements
from tablewright.sources.xml_inference import flatten_records
from tablewright.sources.xml_records import read_archived_records, read_records
from tests import brute_force
from tests.awkward_data import FILE_NAMES
from tests.support import assert_rows, rows_of, write_files


def select_records_with_location(records_df):
    return records_df.select("file_name", "record_no", "record")


def expected_records(files):
    return [
        (name, record_no, record)
        for name, text in files.items()
        for record_no, record in enumerate(brute_force.split_records(text), start=1)
    ]


@pytest.mark.parametrize("split_bytes", ["211", "1500"])
def test_preserves_records_and_numbering_across_input_splits(
    spark, tmp_path, split_bytes
):
    body = "".join(
        f'<student id="{number}">\r\n<name>{"é" * (number * 37 % 250)}</name></student>{"<student/>" * (number % 3)}'
        for number in range(9)
    )
    files = {
        "whole.xml": f"<students>{body}</student></students>",
        "ends at end tag.xml": f'\N{BYTE ORDER MARK}<students>{body}<student id="z"></student>',
        "cut between children.xml": f'\N{BYTE ORDER MARK}<students>{body}<student id="z"><name>N</name>',
        "left open.xml": f'<student id="o">{"<student/><students>" * 90}</student >{body}<student><student/>',
        "small.xml": '<students><student id="s"/></students>',
    }
    split_settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": "6",
    }
    with using_settings(spark, split_settings):
        assert_rows(
            select_records_with_location(
                read_records(spark, write_files(tmp_path, files), "student")
            ),
            expected_records(files),
        )


def test_handles_split_boundary_at_any_byte_of_a_record(spark, tmp_path):
    record = "<student><</students></student>"
    files = {
        f"{offset}.xml": " " * offset + record * 5 + "<student>" * (offset % 2)
        for offset in range(len(record))
    }
    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "53",
            "spark.sql.files.maxPartitionNum": "4",
        },
    ):
        assert_rows(
            select_records_with_location(
                read_records(spark, write_files(tmp_path, files), "student")
            ),
            expected_records(files),
        )


def test_long_record_is_not_truncated(spark, tmp_path):
    files = {
        "long.xml": f'<student id="{"i" * 200_000}">{"<name>n</name>" * 50_000}</student><student/>'
    }
    assert_rows(
        select_records_with_location(
            read_records(spark, write_files(tmp_path, files), "student")
        ),
        expected_records(files),
    )


@pytest.mark.parametrize(
    "ending",
    ["</students>", "", "<student>3", "<student>3</student ><student>4</student>"],
)
def test_reads_records_from_compressed_file(spark, tmp_path, ending):
    text = f"<students><student>{'1' * 500}</student><student>2</student>{ending}"
    (tmp_path / "a.xml.gz").write_bytes(gzip.compress(text.encode()))
    assert_rows(
        select_records_with_location(read_records(spark, str(tmp_path), "student")),
        expected_records({"a.xml.gz": text}),
    )


def test_file_of_self_closing_records_is_split_across_partitions(
    spark, tmp_path, as_if_large
):
    records = [f'<student id="{number}"/>' for number in range(1000)]
    files = {
        "closed.xml": "".join(records),
        "open.xml": "".join([*records[:9], "<student>", *records, "</student>"]),
    }
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        records_df = select_records_with_location(
            read_records(spark, write_files(tmp_path, files), "student")
        )
        assert_rows(records_df, expected_records(files))
        assert (
            records_df.where("file_name = 'closed.xml'")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 2
        )


def fields_of(spark, records):
    parsed_df = create_local_dataframe(spark, zip(records), "text string").select(
        parse_record_fields(col("text"))
    )
    return [fields for (fields,) in rows_of(parsed_df)]


def test_parsed_fields_match_elementtree_on_random_markup(spark):
    rng = random.Random(0)
    valid_parts = [
        "x",
        " ",
        "\r\n",
        "\r",
        'ID="7" > ',
        "&lt;&amp;lt;&apos;&quot;",
        "&#13;&#x0001F600;&#00000000065;",
    ]
    valid_parts += [
        "]]",
        "/>",
        "<![CDATA[<a>&amp;\r]]]>",
        "<!--<a/>-->",
        "<?a </a>?>",
        "&#xFEFF;",
    ]
    invalid_parts = [
        "&",
        "&#0;",
        "&nbsp;",
        "<",
        "]]>",
        "\x01",
        "\uffff",
        "</a>",
        "<a>",
        "</r>",
        "</r><r>",
        "<!-- -- -->",
    ]
    attributes = [
        "",
        "",
        ' id="a"',
        " id='\t\r\n&#9;>'",
        ' ID = "/>" \nid=""',
        " id=\"a ID='b'\"",
    ]

    def generate_element(name, depth):
        start_tag = f"<{name}{rng.choice(attributes) * rng.choices([1, 2], [60, 1])[0]}"
        if rng.random() < 0.2:
            return start_tag + rng.choice(["/>", " />"])
        return f"{start_tag}>{''.join(generate_content(depth) for _ in range(rng.randrange(4)))}</{name}{rng.choice(['', '', ' '])}>"

    def generate_content(depth):
        if depth and rng.random() < 0.6:
            return generate_element(
                rng.choice(["a", "A", "_id", "r", "é-1"]), depth - 1
            )
        return rng.choice(invalid_parts if rng.random() < 0.05 else valid_parts)

    def parse_with_etree(text):
        try:
            record = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        return tuple(
            (*field, i < len(record.attrib))
            for i, field in enumerate(brute_force.extract_raw_fields(record))
        )

    records = [generate_element("r", rng.randrange(4)) for _ in range(3000)]
    template = '<r id="{}">\n <a>{}</a><b></b></r>'
    records += [
        template.format(*pair)
        for pair in itertools.product(
            [*valid_parts, *invalid_parts, "", "a=b", "'", "\t"], repeat=2
        )
    ]
    mismatches = [
        record
        for record, actual in zip(records, fields_of(spark, records))
        if actual != parse_with_etree(record)
    ]
    assert sorted(mismatches, key=len)[:20] == []
    validity_df = create_local_dataframe(
        spark, zip([*records, None]), "text string"
    ).select(is_well_formed(col("text")))
    assert rows_of(validity_df) == [
        *((parse_with_etree(record) is not None,) for record in records),
        (False,),
    ]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text() | st.text("<>&\"' \t\r\n;#ID=]"), min_size=60, max_size=60))
def test_escaped_id_and_name_round_trip(spark, texts):
    text = col("text")
    record = format_string(
        '<student id="%s"><name>%s</name></student>', escape_xml(text), escape_xml(text)
    )
    df = create_local_dataframe(spark, zip(texts), "text string")
    actual = rows_of(
        df.select(is_valid_xml_text(text), parse_record_fields(record)["text"])
    )
    assert actual == [
        (True, (text, text)) if is_valid else (False, None)
        for text, (is_valid, _) in zip(texts, actual)
    ]


def test_large_document_is_split_across_partitions(spark, as_if_large):
    documents_df = create_local_dataframe(
        spark, [("large", "<r/>" * 1000), ("small", "<r/>")], "name string, text string"
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        rows = rows_of(
            read_archived_records(documents_df, "text", "r").select(
                "name", "record_no", spark_partition_id()
            )
        )
    assert sorted(row[:2] for row in rows) == [
        *(("large", record_no) for record_no in range(1, 1001)),
        ("small", 1),
    ]
    assert len({partition_id for name, _, partition_id in rows if name == "large"}) > 2


def test_flattens_records_with_inferred_schema(spark, tmp_path):
    orders_xml = """<orders>
        <order no="1"><ship-to><city>Ur</city></ship-to>
            <item><price>2</price></item><item><price>2.5</price></item></order>
        <order no="2"><oops></order>
        <order no="3"/></orders>"""
    flat_df = flatten_records(
        read_records(spark, write_files(tmp_path, {"o.xml": orders_xml}), "order"),
        "order",
    )
    assert_rows(
        flat_df.select(
            "source_record_no",
            "_no",
            "shipto_city",
            "item_pos",
            "item_price",
            "source_malformed_text",
        ),
        [
            (1, 1, "Ur", 0, 2.0, None),
            (1, 1, "Ur", 1, 2.5, None),
            (2, None, None, None, None, '<order no="2"><oops></order>'),
            (3, 3, None, None, None, None),
        ],
    )


def test_renames_inferred_fields_with_column_list_of_matching_length(spark):
    records_df = create_local_dataframe(
        spark,
        [('<o no="1"><to><city>Ur</city></to><at>5</at><by>Bo</by></o>',)],
        "record string",
    )
    flat_df = flatten_records(records_df, "o", ["number", "hour", "buyer", "ship"])
    assert_rows(
        flat_df.select("number", "hour", "buyer", "ship_city"), [(1, 5, "Bo", "Ur")]
    )
    with pytest.raises(ValueError, match="one name for each"):
        flatten_records(records_df, "o", ["number"])


def test_many_landed_files_with_arbitrary_names_round_trip(spark, tmp_path):
    names = [*FILE_NAMES, *(f"{number}.xml" for number in range(10_100))]
    files = [(name, 1, f"<r>text of\r\n{name}</r>") for name in names]
    folder = tmp_path / "with [space]"
    land_files(
        create_local_dataframe(spark, files, "name string, no int, text string"),
        col("name"),
        col("text"),
        str(folder),
    )
    assert max(len(list(subfolder.iterdir())) for subfolder in folder.iterdir()) < 1100
    assert_rows(read_records(spark, str(folder), "r"), files)


def test_delimited_table_keeps_every_line_and_is_created_once(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "it's", {"d.txt": 'id|name\r\n1|"a|b"\n\n2|\n3\n 4|x'}
    )
    expected = [
        (None, "name"),
        (1, '"a'),
        (None, None),
        (2, ""),
        (3, None),
        (None, "x"),
    ]
    assert_rows(
        ensure_delimited_table(warehouse, "t", folder, "id int, name string", "|"),
        expected,
    )
    assert_rows(
        ensure_delimited_table(warehouse, "t", str(tmp_path / "other"), "other string"),
        expected,
    )


def test_reads_multiline_column_list_without_trimming(spark, tmp_path):
    write_files(tmp_path, {"columns.txt": "a, b\r\nc\n"})
    assert read_column_list(spark, str(tmp_path / "columns.txt")) == ["a", " b", "c"]


def test_reads_sql_files_as_whole_text(spark, tmp_path):
    folder = write_files(
        tmp_path / "checks",
        {"b.v2.sql": "select\n1;select 2", "a b.sql": "-- nothing;"},
    )
    files = read_sql_files(spark, [folder])
    assert files == [
        SqlFile("checks/a b.sql", ()),
        SqlFile("checks/b.v2.sql", ("select\n1", "select 2")),
    ]
    assert files[1].stem == "b"


@pytest.mark.parametrize(
    ("text", "statements"),
    [
        ("a;;\n ; b", ("a", "b")),
        ("a ';' \";\" `;`; b;", ("a ';' \";\" `;`", "b")),
        (r"a 'it\'s;' 'it''s;'; b", (r"a 'it\'s;' 'it''s;'", "b")),
        (r"a r'\'; b or'\';'", (r"a r'\'", r"b or'\';'")),
        ("a -- it's; so\r\nb; -- end;", ("a -- it's; so\r\nb",)),
        ("a '--'; b '/*'; c", ("a '--'", "b '/*'", "c")),
        ("/* x; /* it's; */ y; */; a /*+ hint */ b", ("a /*+ hint */ b",)),
        ("a; /* never closed; b", ("a", "/* never closed; b")),
    ],
)
def test_splits_statements_on_semicolons_outside_quotes_and_comments(text, statements):
    assert split_statements(text) == statements


@given(st.lists(st.text(alphabet="a;'\"`\\-/*\n "), max_size=5))
def test_does_not_split_statements_inside_quotes(texts):
    statements = tuple(
        f"select {quote_literal(text)} as {quote_identifier(text)}" for text in texts
    )
    assert split_statements(";".join(statements)) == statements
