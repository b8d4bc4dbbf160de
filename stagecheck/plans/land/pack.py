"""The land-records rule pack: 36 audit checks over land, lease and well records.

Each check is a declaration built from the generic operators. Row checks are
fused per table when the pack runs; the others are joins or probes whose
inputs are narrowed to the columns they need and reduced to one row per key
before any shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.functions.verdict import CHECK, norm, text
from stagecheck.operators import row, table
from stagecheck.operators.links import reciprocal
from stagecheck.operators.reconcile import KEY, reconcile_summary, summarize_feed
from stagecheck.plans.checks import FrameCheck, Pack, RowCheck, Tables
from stagecheck.plans.land import params
from stagecheck.plans.land.params import ClientCodes

AGREEMENT = "Agreement"
TRACT = "AgreementTract"
DOI = "AgreementTractDOI"
PROVISION = "AgreementProvision"
PAYEE = "AgreementPayee"
ASSET_INTEREST = "AssetInterest"
ASSET = "Asset"
CROSS_REFERENCE = "CrossReference"
OWNER = "Owner"
DOCUMENT = "Document"


def is_payment(codes: ClientCodes) -> Column:
    return norm("agreement_provision_type_code").isin(list(codes.payment_types))


def category_of(status_code: Column, codes: ClientCodes) -> Column:
    """The status category of a tract status code, NULL when it has none."""
    code = norm(status_code)
    return F.coalesce(F.lit(None).cast("string"), *[F.when(code == k, F.lit(v)) for k, v in codes.status_category.items()])


def grid_key(df_columns_prefix: str = "") -> list[Column]:
    """Normalized legal-location key, NULL-tolerant as the land grid needs."""
    keys = []
    for c in params.GRID_COLUMNS:
        col = F.col(f"{df_columns_prefix}{c}")
        if c in params.GRID_NUMBER_COLUMNS:
            keys.append(F.coalesce(col, F.lit(0)))
        else:
            keys.append(norm(F.coalesce(col, F.lit("NULL"))))
    return keys


# Frame-check builders -------------------------------------------------------


def code_combination(t: Tables, codes: ClientCodes) -> DataFrame:
    """One verdict per tract of an existing agreement, under the agreement's id."""
    agreements = t["agreement"].select(
        "agreement_id", "agreement_class_code", "agreement_type_code", "agreement_rights_type_code"
    )
    tracts = t["agreement_tract"].select("agreement_tract_id", "agreement_id", "agreement_tract_status_code")
    joined = tracts.join(agreements, "agreement_id", "inner")
    parts = [
        norm("agreement_class_code"),
        norm("agreement_type_code"),
        norm("agreement_rights_type_code"),
        norm("agreement_tract_status_code"),
    ]
    message = F.concat(F.lit("code combination not allowed: "), F.concat_ws("/", *[text(p) for p in parts]))
    v = row.allowed_tuple(parts, params.allowed_combinations(codes.allowed_code_sets), message)
    return joined.select(
        F.col("agreement_id").alias("record_id"),
        F.col("agreement_tract_id").cast("string").alias("record_key"),
        v.status.alias("status"),
        v.message.alias("message"),
    )


def on_land_grid(t: Tables) -> DataFrame:
    tracts = t["agreement_tract"].select("agreement_tract_id", *params.GRID_COLUMNS)
    grid = t["land_grid"].select(*params.GRID_COLUMNS)
    return table.matches_lookup(
        tracts, "agreement_tract_id", grid_key(), grid, grid_key(), "legal location is not in the land grid"
    )


def lessor_and_company(t: Tables) -> DataFrame:
    roles = [
        ("lessor interest", norm("agreement_tract_doi_interest_type_code") == "LESSOR"),
        ("company interest", F.col("company_int") == 1),
    ]
    doi = t["tract_doi"].select("agreement_tract_id", "agreement_tract_doi_interest_type_code", "company_int")
    tracts = t["agreement_tract"].select("agreement_tract_id")
    return table.has_child_roles(tracts, "agreement_tract_id", "agreement_tract_id", doi, "agreement_tract_id", roles)


def company_interest_type(t: Tables, codes: ClientCodes) -> DataFrame:
    """The client's interests on ORRI, NPRI and mineral tracts need company types."""
    doi = (
        t["tract_doi"]
        .where(F.col("company_int") == 1)
        .select("agreement_tract_doi_id", "agreement_tract_id", "agreement_tract_doi_interest_type_code")
    )
    tracts = (
        t["agreement_tract"]
        .select(
            "agreement_tract_id",
            "agreement_id",
            "agreement_tract_number",
            category_of(F.col("agreement_tract_status_code"), codes).alias("category"),
        )
        .where(F.col("category").isNotNull())
        .join(t["agreement"].select("agreement_id"), "agreement_id", "left_semi")
    )
    joined = doi.join(tracts, "agreement_tract_id", "inner")
    kind = norm("agreement_tract_doi_interest_type_code")
    where = F.concat(
        F.lit("agreement "),
        F.col("agreement_id").cast("string"),
        F.lit(" tract "),
        F.coalesce(F.col("agreement_tract_number"), F.lit("")),
        F.lit(": company interest type should be "),
    )
    cases = [
        ((F.col("category") == cat) & (kind == plain), F.concat(where, F.lit(expected)))
        for cat, plain, expected in codes.company_interest_type
    ]
    v = row.forbidden(cases)
    return joined.select(
        F.col("agreement_tract_doi_id").alias("record_id"), v.status.alias("status"), v.message.alias("message")
    )


def payment_payees(t: Tables, codes: ClientCodes) -> DataFrame:
    provisions = t["provision"].where(is_payment(codes)).select("agreement_provision_id")
    payees = t["payee"].select("agreement_provision_id")
    return table.has_child(
        provisions,
        "agreement_provision_id",
        F.col("agreement_provision_id"),
        payees,
        F.col("agreement_provision_id"),
        "payment provision has no payee",
    )


def amount_matches_payees(t: Tables) -> DataFrame:
    provisions = t["provision"].select("agreement_provision_id", "provision_amount")
    payees = t["payee"].select("agreement_provision_id", "payee_amount")
    return table.child_sum_equals(
        provisions,
        "agreement_provision_id",
        "provision_amount",
        payees,
        "agreement_provision_id",
        "payee_amount",
        sum_name="payee_total",
        label="provision amount",
    )


def payee_owner(t: Tables) -> DataFrame:
    payees = t["payee"].select("agreement_payee_id", "owner_number")
    owners = t["owner_master"].select("owner_number")
    message = F.concat(F.lit("owner number "), text("owner_number"), F.lit(" is not in the owner master"))
    return table.references(
        payees, "agreement_payee_id", norm("owner_number"), owners, norm("owner_number"), message
    )


def well_feed_populated(t: Tables) -> DataFrame:
    return table.not_empty(t["acctg_well"], CHECK, "the accounting well extract is empty")


def owner_feed_populated(t: Tables) -> DataFrame:
    return table.not_empty(t["acctg_owner"], CHECK, "the accounting owner extract is empty")


def well_summary(feed: DataFrame) -> DataFrame:
    """Accounting well rows reduced to one row per normalized well number."""
    return summarize_feed(feed, norm("well_number"), [(f, F.col(f)) for _, f in params.WELL_PAIRS], nulls="zero")


def owner_summary(feed: DataFrame) -> DataFrame:
    """Accounting owner rows reduced to one row per normalized owner number."""
    return summarize_feed(feed, norm("owner_number"), [("owner_name", norm("owner_name"))], nulls="ignore")


def reconcile_wells(assets: DataFrame, summary: DataFrame) -> DataFrame:
    return reconcile_summary(
        assets,
        "asset_id",
        norm("asset_number"),
        [(f, F.col(w)) for w, f in params.WELL_PAIRS],
        summary,
        nulls="zero",
        labels=[f"{w}/{f}" for w, f in params.WELL_PAIRS],
        missing_in_feed="well is missing from the accounting extract",
        missing_in_target=F.concat(F.lit("accounting well "), F.col(KEY), F.lit(" has no asset")),
        feed_without_key="accounting well rows without a well number",
    )


def reconcile_owners(owners: DataFrame, summary: DataFrame) -> DataFrame:
    return reconcile_summary(
        owners,
        "owner_id",
        norm("owner_number"),
        [("owner_name", norm("owner_name"))],
        summary,
        nulls="ignore",
        labels=["owner name"],
        missing_in_feed="owner is missing from the accounting extract",
        missing_in_target=F.concat(F.lit("accounting owner "), F.col(KEY), F.lit(" is not in the owner master")),
        feed_without_key="accounting owner rows without an owner number",
    )


def well_reconciliation(t: Tables) -> DataFrame:
    assets = t["asset"].select("asset_id", "asset_number", *[w for w, _ in params.WELL_PAIRS])
    return reconcile_wells(assets, well_summary(t["acctg_well"]))


def owner_reconciliation(t: Tables) -> DataFrame:
    owners = t["owner_master"].select("owner_id", "owner_number", "owner_name")
    return reconcile_owners(owners, owner_summary(t["acctg_owner"]))


def link_end(kind: str) -> list[Column]:
    return [norm(f"{kind}_type_code"), F.col(f"{kind}_id"), F.coalesce(F.col(f"{kind}_tract_id"), F.lit(0).cast("bigint"))]


def end_text(kind: str) -> Column:
    return F.concat_ws(
        " ",
        text(norm(f"{kind}_type_code")),
        F.col(f"{kind}_id").cast("string"),
        F.lit("tract"),
        F.coalesce(F.col(f"{kind}_tract_id"), F.lit(0).cast("bigint")).cast("string"),
    )


LINK_COLUMNS = (
    "cross_reference_id",
    "parent_type_code",
    "parent_id",
    "parent_tract_id",
    "child_type_code",
    "child_id",
    "child_tract_id",
)


def reciprocal_links(links: DataFrame) -> DataFrame:
    message = F.concat(F.lit("no reverse link for "), end_text("parent"), F.lit(" -> "), end_text("child"))
    judged = reciprocal(links.select(*LINK_COLUMNS), link_end("parent"), link_end("child"), LINK_COLUMNS, message)
    return judged.select(
        F.col("cross_reference_id").alias("record_id"), F.col("status"), F.col("message")
    )


def cross_reference_reciprocal(t: Tables) -> DataFrame:
    return reciprocal_links(t["cross_reference"])


def interest_duplicates(t: Tables) -> DataFrame:
    ai = t["asset_interest"]
    groups = table.no_duplicates(ai, "asset_interest_id", ["asset_id", *params.ASSET_INTEREST_VALUES])
    return groups.select("record_id", "rows", "status", "message")


def document_review(t: Tables) -> DataFrame:
    return table.manual(
        t["agreement"], "open the source documents and compare them with the loaded agreements"
    )


# The pack -------------------------------------------------------------------


def build_pack(codes: ClientCodes = ClientCodes()) -> Pack:
    """The land pack under a client's own code lists and limits."""
    payment = partial(is_payment, codes)
    checks = (
        RowCheck(
            "agreement_name_by_class", AGREEMENT,
            "Agreement name is set on contracts (CON) only, and every agreement has a class",
            "agreement", "agreement_id",
            lambda: row.populated_iff(
                "agreement_name",
                norm("agreement_class_code") == "CON",
                unknown="agreement class code is missing",
                missing="contract agreement has no name",
                unexpected="agreement name is set on a non-contract class",
            ),
        ),
        RowCheck(
            "agreement_term_complete", AGREEMENT,
            "Agreement term, term unit and expiry are set; extension details are reviewed when missing",
            "agreement", "agreement_id",
            lambda: row.tiered_complete(
                ["term", "term_unit", "expire_date_calc"],
                ["extended_term", "extended_term_unit", "extended_exp_date_calc"],
            ),
            guidance="CHECK rows: compare the extension terms with the lease document",
        ),
        FrameCheck(
            "agreement_code_combination", AGREEMENT,
            "Agreement class, type and rights codes with each tract status form an allowed combination",
            ("agreement", "agreement_tract"), partial(code_combination, codes=codes), has_key=True,
            guidance="example ids are agreements; the log names each tract",
        ),
        RowCheck(
            "tract_area_required", TRACT, "Every agreement tract is tied to an operating area",
            "agreement_tract", "agreement_tract_id", lambda: row.required("area_id"),
        ),
        RowCheck(
            "tract_acreage_complete", TRACT, "Tract gross, reported and calculated net acreages are all set",
            "agreement_tract", "agreement_tract_id",
            lambda: row.complete([
                "gross_acres", "gross_reported_acres", "first_party_net_acres_calc", "group_net_acres_calc",
                "company_net_acres_calc", "company_nria_calc", "responsible_net_acres_calc",
                "net_mineral_acres_calc",
            ]),
        ),
        RowCheck(
            "tract_acreage_order", TRACT,
            "Tract net mineral and first-party net acres are within gross; company net within net mineral",
            "agreement_tract", "agreement_tract_id",
            lambda: row.ordered([
                ("net_mineral_acres_calc", "gross_acres"),
                ("first_party_net_acres_calc", "gross_acres"),
                ("company_net_acres_calc", "net_mineral_acres_calc"),
            ]),
        ),
        RowCheck(
            "tract_formation_complete", TRACT, "Tract formation range and formation list are calculated",
            "agreement_tract", "agreement_tract_id",
            lambda: row.complete(["formation_from_calc", "formation_to_calc", "formations_calc"]),
        ),
        FrameCheck(
            "tract_on_land_grid", TRACT, "Tract legal location exists in the land grid",
            ("agreement_tract", "land_grid"), on_land_grid,
        ),
        FrameCheck(
            "tract_lessor_and_company_interest", TRACT,
            "Every tract has a lessor interest and a company interest in its division of interest",
            ("agreement_tract", "tract_doi"), lessor_and_company,
        ),
        RowCheck(
            "agreement_tract_number_digits", TRACT, "Agreement tract numbers have four digits",
            "agreement_tract", "agreement_tract_id", lambda: row.digits("agreement_tract_number", 4),
        ),
        FrameCheck(
            "doi_company_interest_type", DOI,
            "Company interests on ORRI, NPRI and mineral tracts use the company interest types",
            ("tract_doi", "agreement_tract", "agreement"), partial(company_interest_type, codes=codes),
        ),
        RowCheck(
            "doi_billing_decimal_required", DOI, "Every division-of-interest row has a billing decimal",
            "tract_doi", "agreement_tract_doi_id", lambda: row.required("billing_decimal"),
        ),
        RowCheck(
            "doi_conveyed_decimal_required", DOI, "Every division-of-interest row has a conveyed decimal",
            "tract_doi", "agreement_tract_doi_id", lambda: row.required("conveyed_decimal"),
        ),
        RowCheck(
            "doi_owner_number_required", DOI,
            "Division-of-interest rows carry an owner number, except royalty-rate and override-burden rows",
            "tract_doi", "agreement_tract_doi_id",
            lambda: row.required_unless("owner_number", norm("owner_name").isin(list(codes.placeholder_owners))),
        ),
        RowCheck(
            "doi_company_name_known", DOI, "Company interests name one of the client's company codes",
            "tract_doi", "agreement_tract_doi_id",
            lambda: row.one_of(
                norm("owner_name"),
                codes.company_codes,
                F.concat(F.lit("unknown company name: "), text("owner_name")),
            ),
            where=lambda: F.col("company_int") == 1,
        ),
        RowCheck(
            "provision_yes_no_required", PROVISION, "Every provision has its yes/no flag set",
            "provision", "agreement_provision_id", lambda: row.required("yes_no"),
        ),
        RowCheck(
            "payment_schedule_complete", PROVISION,
            "Payment provisions have first and last call dates, frequency and frequency unit",
            "provision", "agreement_provision_id",
            lambda: row.complete(["first_call_date", "last_call_date", "frequency", "frequency_unit"]),
            where=payment,
        ),
        RowCheck(
            "payment_amount_required", PROVISION, "Payment provisions have an amount",
            "provision", "agreement_provision_id", lambda: row.required("provision_amount"), where=payment,
        ),
        FrameCheck(
            "payment_has_payee", PROVISION, "Payment provisions have at least one payee",
            ("provision", "payee"), partial(payment_payees, codes=codes),
        ),
        FrameCheck(
            "provision_amount_matches_payees", PROVISION,
            "Provision amount equals the sum of its payees' amounts, to the cent",
            ("provision", "payee"), amount_matches_payees,
        ),
        RowCheck(
            "provision_paid_by_required", PROVISION, "Every provision says who pays it",
            "provision", "agreement_provision_id", lambda: row.required("agreement_paid_by_code"),
        ),
        RowCheck(
            "provision_jib_category_required", PROVISION,
            "Every provision has a joint-interest billing category",
            "provision", "agreement_provision_id", lambda: row.required("agreement_jib_category_code"),
        ),
        FrameCheck(
            "payee_owner_exists", PAYEE, "Every payee's owner number is in the owner master",
            ("payee", "owner_master"), payee_owner,
        ),
        RowCheck(
            "payee_payment_method_required", PAYEE, "Every payee has a payment method",
            "payee", "agreement_payee_id", lambda: row.required("payment_method_code"),
        ),
        RowCheck(
            "asset_complete", ASSET, "Every well has its name, class, type, status and area",
            "asset", "asset_id",
            lambda: row.complete(["asset_name", "asset_class_code", "asset_type_code", "asset_status_code", "area_id"]),
        ),
        RowCheck(
            "asset_api_number_digits", ASSET, "Well API numbers have fourteen digits",
            "asset", "asset_id", lambda: row.digits("api_number", 14),
        ),
        RowCheck(
            "asset_interest_total_limit", ASSET,
            "A well's working, override, royalty and net revenue interests total at most 100",
            "asset", "asset_id",
            lambda: row.sum_at_most(
                ["wi_calc", "orri_calc", "ri_calc", "nrioil_calc", "nrigas_calc"], codes.interest_total_limit
            ),
        ),
        RowCheck(
            "asset_interest_complete", ASSET_INTEREST,
            "Every well interest line has working, override, royalty and net revenue interests",
            "asset_interest", "asset_interest_id",
            lambda: row.complete(["wi", "orri", "ri", "nrioil", "nrigas"]),
        ),
        FrameCheck(
            "asset_interest_duplicates", ASSET_INTEREST,
            "No well interest line is loaded twice with the same values",
            ("asset_interest",), interest_duplicates,
        ),
        FrameCheck(
            "well_feed_populated", ASSET_INTEREST,
            "The accounting well extract is loaded before wells are reconciled",
            ("acctg_well",), well_feed_populated,
        ),
        FrameCheck(
            "well_reconciliation", ASSET,
            "Wells and the accounting well extract match both ways, with equal interests",
            ("asset", "acctg_well"), well_reconciliation, has_key=True,
        ),
        RowCheck(
            "owner_number_required", OWNER, "Every owner has an owner number",
            "owner_master", "owner_id", lambda: row.required("owner_number"),
        ),
        FrameCheck(
            "owner_feed_populated", OWNER,
            "The accounting owner extract is loaded before owners are reconciled",
            ("acctg_owner",), owner_feed_populated,
        ),
        FrameCheck(
            "owner_reconciliation", OWNER,
            "Owners and the accounting owner extract match both ways, with equal names",
            ("owner_master", "acctg_owner"), owner_reconciliation, has_key=True,
            only_if_rows="acctg_owner",
            guidance="skipped while the owner extract is empty; see owner_feed_populated",
        ),
        FrameCheck(
            "cross_reference_reciprocal", CROSS_REFERENCE,
            "Every cross-reference link has its reverse link",
            ("cross_reference",), cross_reference_reciprocal,
            guidance="open both records in the land application to add the missing direction",
        ),
        FrameCheck(
            "document_review_reminder", DOCUMENT,
            "Source documents are opened and compared with the loaded agreements",
            ("agreement",), document_review,
            guidance="a person signs this off; no data check replaces it",
        ),
    )
    return Pack("land", checks)


LAND_PACK = build_pack()
