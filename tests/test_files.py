import datetime as dt
import os
import tempfile
import zipfile

import pyarrow as pa

from innledger import storage
from innledger.plans import loads

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(path):
    """A two-sheet workbook: shared and inline strings, an empty cell, a number (made up for the test)."""
    sheet1 = (f'<worksheet xmlns="{MAIN}"><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Voodikohad</t></is></c></row>'
              '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>12</v></c></row>'
              '<row><c/><c t="inlineStr"><is><t>3</t></is></c></row>'
              '</sheetData></worksheet>')
    sheet2 = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>'
    shared = f'<sst xmlns="{MAIN}"><si><t>Turismiobjekti nimi</t></si><si><t>Villa Õ</t></si></sst>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="A" sheetId="1" r:id="rId1"/><sheet name="B" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", shared)


def test_tax_files_found_through_page_links(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up publisher page and tax files
    html = ('<a href="/f/latest.csv" title="Paid taxes, latest">l</a>'
            '<a href="https://files.example/archive.csv" title=" Paid taxes, archive ">a</a>')
    pages = spark.createDataFrame([(7, html)], "page_id bigint, html string")
    os.makedirs(os.path.join(landing, "f"))
    os.makedirs(os.path.join(landing, "files.example"))
    with open(os.path.join(landing, "f", "latest.csv"), "w", encoding="utf-8") as fh:
        fh.write('"Registry code","Year","Data date","Turnover I qtr"\n"10000000","2025","10.01.2025","NA"\n')
    with open(os.path.join(landing, "files.example", "archive.csv"), "w", encoding="utf-8") as fh:
        fh.write('"Year","Registry code","Turnover I qtr"\n"2024","10000000","5.0"\n')
    bronze = storage.scratch_path(spark, "test/tax_files")
    period = dt.date(2025, 1, 1)
    out = loads.load_tax_files(spark, pages, 7, landing, bronze, period, "both", dt.datetime(2025, 1, 5, 4))
    payloads = sorted(r["raw_json"] for r in out.collect())
    assert len(payloads) == 2
    archive = [p for p in payloads if '"Year": "2024"' in p]
    latest = [p for p in payloads if '"Year": "2025"' in p]
    assert len(archive) == len(latest) == 1
    assert '"Data date": null' in archive[0] and '"Turnover I qtr": "5.0"' in archive[0]
    assert '"Turnover I qtr": null' in latest[0] and '"Data date": "10.01.2025"' in latest[0]
    try:
        loads.load_tax_files(spark, pages.limit(0), 7, landing, bronze, period)
        raise AssertionError("a missing link must fail the load")
    except Exception as err:
        assert "no link" in str(err)
