"""Source headers of the two feeds and the columns that stand for them.

The register and tax files are published with Estonian and English column
headers.  Landed extracts keep each file's cells in columns with plain names;
the values below say which source header each such column stands for, in file
order.
"""

from __future__ import annotations

NBSP = " "

# housing register: landed extract column -> source header
HOUSING_HEADERS: dict[str, str] = {
    "registry_code": "Ettevõtte registrikood",
    "object_name": "Turismiobjekti nimi",
    "category": "Kategooria",
    "object_type": "Tüüp",
    "stars": "Tärnid",
    "booking_link": "Broneerimise link",
    "rooms_total": "Tubade arv kokku",
    "beds_total": "Voodikohad",
    "beds_high_season": "Voodikohtade arv kõrghooajal",
    "beds_low_season": "Voodikohtade arv madalhooajal",
    "caravan_places": "Haagissuvila kohtade arv",
    "tent_places": "Telkimiskohtade arv",
    "season": "Hooaeg",
    "season_period": "Hooaja periood",
    "open_period": "Lahtiolekuaeg",
    "opening_hours": "Avatud ajad",
    "object_address": "Turismiobjekti aadress",
    "area": "Piirkond",
    "islands": "Saared",
    "company_name": "Ettevõtte nimi",
    "company_website": "Ettevõtte koduleht",
    "company_email": "Ettevõtte e-post",
    "company_phone": "Ettevõtte telefon",
    "company_address": "Ettevõtte aadress",
    "facebook": "facebook",
    "instagram": "instagram",
    "tiktok": "tiktok",
    "amenities": "Omadused ja üldine varustus",
    "themes": "Teemaviited",
    "extra_info": "Lisainfo",
    "last_modified": "Viimati muudetud",
    "reg_nr_old": "REG NR" + NBSP,
}

REGISTRY_HEADER = "Ettevõtte registrikood"

# spellings of the registry header, compared ignoring case after normalisation
REGISTRY_HEADER_ALIASES = (
    "ettevõtte registrikood",
    "ettevotte registrikood",
    "ettevõtte regnr",
    "ettevõtte reg nr",
    "registrikood",
    "reg nr",
)

# payload keys silver reads the owner code from, in order, exact case
REGISTRY_PAYLOAD_KEYS = (
    "Ettevõtte registrikood",
    "ettevõtte registrikood",
    "Ettevotte registrikood",
    "Ettevõtte regnr",
    "Registrikood",
    "Reg nr",
)

# the six capacity headers; a missing or negative count is loaded as 0
CAPACITY_HEADERS = (
    "Tubade arv kokku",
    "Voodikohad",
    "Voodikohtade arv kõrghooajal",
    "Voodikohtade arv madalhooajal",
    "Haagissuvila kohtade arv",
    "Telkimiskohtade arv",
)

AMENITIES_HEADER = "Omadused ja üldine varustus"
THEMES_HEADER = "Teemaviited"
NAME_HEADER = "Turismiobjekti nimi"

# silver housing column -> payload key (text columns copied as they are)
HOUSING_TEXT_FIELDS: dict[str, str] = {
    "name": "Turismiobjekti nimi",
    "category": "Kategooria",
    "type": "Tüüp",
    "booking_link": "Broneerimise link",
    "seasonal_flag_raw": "Hooaeg",
    "season_period": "Hooaja periood",
    "opening_hours_type": "Lahtiolekuaeg",
    "opening_times": "Avatud ajad",
    "address": "Turismiobjekti aadress",
    "region": "Piirkond",
    "island": "Saared",
    "company_name": "Ettevõtte nimi",
    "company_website": "Ettevõtte koduleht",
    "company_email": "Ettevõtte e-post",
    "company_phone": "Ettevõtte telefon",
    "company_address": "Ettevõtte aadress",
    "facebook": "facebook",
    "instagram": "instagram",
    "tiktok": "tiktok",
}

# silver capacity column -> payload key
HOUSING_CAPACITY_FIELDS: dict[str, str] = {
    "rooms_cnt": "Tubade arv kokku",
    "beds_total": "Voodikohad",
    "beds_high_season": "Voodikohtade arv kõrghooajal",
    "beds_low_season": "Voodikohtade arv madalhooajal",
    "caravan_spots": "Haagissuvila kohtade arv",
    "tent_spots": "Telkimiskohtade arv",
}

QUARTER_NUMERALS = ("I", "II", "III", "IV")


def _tax_headers() -> dict[str, str]:
    heads = {
        "registry_code": "Registry code",
        "name": "Name",
        "taxpayer_type": "Type",
        "activity": "Activity",
        "county": "County",
        "tax_year": "Year",
        "data_date": "Data date",
    }
    for n, r in enumerate(QUARTER_NUMERALS, start=1):
        heads[f"turnover_q{n}"] = f"Turnover {r} qtr"
        heads[f"state_taxes_q{n}"] = f"State taxes {r} qtr"
        heads[f"labour_taxes_q{n}"] = f"Labour taxes and payments {r} qtr"
        heads[f"employees_q{n}"] = f"Number of employees {r} qtr"
    return heads


# tax files: landed extract column -> source header
TAX_HEADERS: dict[str, str] = _tax_headers()

# the whole-cell texts that pandas reads as missing values by default
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)
