"""Tests for the warehouse Python API and CLI, using synthetic input files."""

import gzip
from decimal import Decimal

import pytest

from claimdock import AMOUNT, CLAIM, Entity, Field, Inbox, Warehouse, cli, parse_layouts
from tests.support import records, collect_sorted_tuples

INVOICE = Entity(
    name="Invoice",
    fields=(Field("InvoiceNo", "invoice_no"), Field("Total", "total", AMOUNT)),
    natural_key=("invoice_no",),
    required=("total",),
    surrogate_key="invoice_sk",
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run(command_line: str) -> tuple[int, str]:
        warehouse_args = (
            []
            if command_line.startswith("query")
            else ["--warehouse", f"{tmp_path}/warehouse"]
        )
        exit_code = cli.main([*command_line.split(), *warehouse_args], spark)
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run


def test_custom_entity_loads_from_definition_and_config_entries(
    spark, tmp_path, folder
):
    (tmp_path / "first.csv").write_text("InvoiceNo,Total\nA,1\nB,n/a\n")
    (tmp_path / "fixes.csv").write_text("Total,InvoiceNo\n2,B\n3,A\n")
    warehouse = Warehouse(spark, folder.path, {INVOICE.name: INVOICE})
    warehouse.configure("BILLING", INVOICE, "", "fixes.csv", load_order=2)
    warehouse.configure("BILLING", INVOICE, "", "first.csv", load_order=1)

    outcome = warehouse.loader(Inbox(spark, tmp_path)).run("BILLING")

    assert (outcome.record.status, outcome.record.rows_processed) == ("Succeeded", 4)
    stored_rows = collect_sorted_tuples(
        warehouse.layers(INVOICE).dw.read(), "invoice_sk", *INVOICE.columns, "run_id"
    )
    assert stored_rows == [(1, "A", Decimal(3), 1), (2, "B", Decimal(2), 1)]


def test_concurrent_groups_load_same_target_without_data_loss(spark, tmp_path, folder):
    warehouse = Warehouse(spark, folder.path, {INVOICE.name: INVOICE})
    groups = ["A", "B", "C"]
    for group in groups:
        (tmp_path / group).write_text(f"InvoiceNo,Total\n{group}1,1\n{group}2,\n")
        warehouse.configure(group, INVOICE, "", group)

    warehouse.loader(Inbox(spark, tmp_path)).run_concurrently(groups)

    layers = warehouse.layers(INVOICE)
    assert collect_sorted_tuples(layers.dw.read(), "invoice_no") == [
        ("A1",),
        ("B1",),
        ("C1",),
    ]
    assert collect_sorted_tuples(layers.dw.read(), "invoice_sk") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(layers.hold.read(), "invoice_no") == [
        ("A2",),
        ("B2",),
        ("C2",),
    ]
    assert collect_sorted_tuples(warehouse.log.read(), "run_id", "status") == [
        (n, "Succeeded") for n in (1, 2, 3)
    ]


def test_cli_configures_runs_and_verifies_load(spark, tmp_path, command):
    (tmp_path / "claim").mkdir()
    (tmp_path / "claim/claim.csv").write_text(
        "ClaimID,MemberID,ProviderID\nC1,M1,P1\nC2,,P1\n,,\n"
    )
    command("configure CLAIMS member/ absent.csv --entity Member")
    command("configure CLAIMS claim/ claim.csv --order 2")

    exit_code, output = command(f"run CLAIMS --inbox {tmp_path}")
    assert exit_code == 1 and "Memberlanding" in output and "'inserted':1" in output

    command("configure CLAIMS member/ absent.csv --entity Member --inactive")
    exit_code, output = command(f"run CLAIMS --inbox {tmp_path}")
    assert (
        exit_code == 0
        and "run2ofCLAIMS:Succeeded" in output
        and "'unchanged':1" in output
    )

    assert "/stg/data-" in command("compact --buckets 2")[1]
    assert "'unchanged':1" in command("phase load")[1]
    assert "|src|3|\n|raw|2|\n|stg|2|\n|hold|1|\n|dw|1|" in command("counts")[1]

    command("close 3 --message cancelled")
    output = command("runs --count 2")[1]
    assert (
        "|1|3|Failed|" in output
        and "|2|2|Succeeded|" in output
        and "|3|1|" not in output
    )
    assert len(records(Warehouse(spark, f"{tmp_path}/warehouse").entries.read())) == 2


def test_cli_writes_named_query_result_to_parquet(spark, datasets, tmp_path, command):
    assert (
        command(
            f"query recent_runs --data {datasets['sample']} --output {tmp_path}/out"
        )[0]
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_unreadable_files_fail_landing_without_blocking_later_files(spark, tmp_path):
    valid_csv = b"InvoiceNo,Total\nA,1\nB,2\n"
    large_csv = valid_csv + b"".join(b"%d,1\n" % (i * 7919) for i in range(100_000))
    # All files except the last are intentionally invalid.
    files = {
        "_hidden.csv": (valid_csv, "pass over"),
        "tab.csv": (valid_csv + b"\t\n", "field_count"),
        "bytes.csv": (valid_csv + b"C\xe9,1\nC\xe8,1\n", "bad_encoding"),
        "header.csv": (b"\xff" + valid_csv, "header"),
        "cut.csv.gz": (gzip.compress(large_csv)[:-1000], "reading file"),
        "plain.csv.gz": (valid_csv, "header"),
        "sound.csv": (valid_csv, None),
    }
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", {INVOICE.name: INVOICE})
    for order, (name, (content, _)) in enumerate(files.items()):
        (tmp_path / name).write_bytes(content)
        warehouse.configure("BILLING", INVOICE, "", name, load_order=order)

    outcome = warehouse.loader(Inbox(spark, tmp_path)).run("BILLING")

    *failed_loads, (_, successful_load) = outcome.loads
    for entry, result in failed_loads:
        assert result.failed_phase == "landing" and len(result.error) < 400
        assert files[entry.source_file_name][1] in result.error
    assert (successful_load.counts["inserted"], outcome.record.error_activity) == (
        2,
        "Invoice landing",
    )


LAYOUTS = """
[Invoice]
fields = [
    { header = "InvoiceNo", name = "invoice_no" },
    { header = "Total", name = "total", type = "amount" },
]
natural_key = ["invoice_no"]
required = ["total"]
surrogate_key = "invoice_sk"

[Claim]
required = ["claim_status"]
"""


def test_parse_layouts_adds_entities_and_overrides_builtins():
    entities = parse_layouts(LAYOUTS)
    assert (entities["Invoice"], entities["Claim"]) == (
        INVOICE,
        CLAIM.requiring(["ClaimStatus"]),
    )


@pytest.mark.parametrize(
    "slip", [("amount", "float"), ("required", "needed"), ("Claim", "X")]
)
def test_parse_layouts_rejects_invalid_layout(slip):
    with pytest.raises(ValueError):
        parse_layouts(LAYOUTS.replace(*slip))


def test_custom_entity_supports_single_phases_full_run_and_migration(tmp_path, command):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/i.csv").write_text("InvoiceNo,Total\nA,1\nB,\n")
    (tmp_path / "layouts.toml").write_text(LAYOUTS)
    layouts_arg = f"--layouts {tmp_path}/layouts.toml"
    inbox_arg = f"--inbox {tmp_path}"
    steps = {
        f"land in i.csv {inbox_arg}": "'landed':2",
        "phase extract --source-system TAPE": "'extracted':2",
        "phase stage": "'held':1",
        "phase load": "'inserted':1",
        "migrate": "'dw_changed':1,'hold_changed':1",
        "migrate ": "'dw_changed':0,'hold_changed':0",
        "configure BILLING in i.csv": "",
    }
    for command_line, expected in steps.items():
        exit_code, output = command(f"{command_line} --entity Invoice {layouts_arg}")
        assert exit_code == 0 and expected in output
    assert (
        "'held':1,'inserted':0" in command(f"run BILLING {inbox_arg} {layouts_arg}")[1]
    )
