"""Hosts under shared suffixes, and full license texts."""

import pytest

from linework.llm.licenses import scan_licenses
from linework.llm.url_filter import judge_urls, site_links

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,
You can obtain one at https://mozilla.org/MPL/2.0/."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the
Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


def test_full_license_texts(spark):
    cases = [
        (ISC, ["isc"]), (BSD.format(""), ["bsd-2-clause"]), (BSD.format(NAMES), ["bsd-3-clause"]), (MPL, ["mpl-2.0"]),
        (GPL, ["gpl", "gpl-3.0-or-later"]), (GPL.replace("version 3", "version 2"), ["gpl", "gpl-2.0-or-later"]),
        # one mandatory word changed or left out
        (ISC.replace("without fee", "without a fee"), []), (BSD.format(NAMES).replace("must retain", "should retain"), []),
        (BSD.format(NAMES.replace("prior ", "")), []), (MPL.replace("subject", "open"), []),
    ]
    docs = spark.createDataFrame([(k, f"Copyright someone\n{text}\nint x;") for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == [labels for _, labels in cases]


def test_sites_under_a_shared_suffix_are_apart(spark):
    hosts = spark.createDataFrame([("www.a.co.uk",), ("b.co.uk",), ("x.y.example.org",)], "host string")
    links = {("www.a.co.uk", "a.co.uk"), ("x.y.example.org", "y.example.org"), ("y.example.org", "example.org")}
    assert {tuple(r) for r in site_links(hosts).collect()} == links | {(b, a) for a, b in links}


@pytest.mark.parametrize(("suffixes", "verdict"), [((), "block"), (("co.uk",), "allow")])
def test_distrust_stays_below_shared_suffixes(spark, suffixes, verdict):
    pages = [(k, f"http://bad{k}.co.uk/x/", None) for k in range(20)] + [(99, "http://good.co.uk/", None)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "co.uk", "/x/")], shared_suffixes=suffixes)
    assert found.filter("page_id = 99").first().verdict == verdict


def test_no_pages_no_verdicts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, [("block", "net", "/")]).collect() == []
