"""Default licence catalogue: full text of short licences, digests of long ones, common notices."""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.documents import literal_table

# Published licence texts and their standard headers.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

RIGHTS_RESERVED = "All rights reserved."

# Digests of long licence texts, as computed by `scan_licences`. Apache is listed with and without
# its appendix. Recompute these if the canonical form changes.
LONG_LICENCE_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    ("CC0-1.0", "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a"),
    (
        "GFDL-1.3-only",
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    (
        "GPL-2.0-only",
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    ),
    (
        "GPL-3.0-only",
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    ),
    (
        "LGPL-2.1-only",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-3.0-only",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)

# Licence aliases used in notices and titles, keyed by SPDX identifier.
PERMISSIVE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "New BSD"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("ISC",),
    "MIT": ("MIT",),
}
RESTRICTIVE_NAMES = {
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL 2.0"),
}

# A one-line notice combines one option from each tuple, a licence name and an optional "License".
NOTICE_PREFIXES = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed", "released", "distributed"),
    ("under", "under the", "under the terms of the"),
)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the catalogue as `(licence, permissive, text, text_digest)`; extend it by union."""
    entries = [(licence, text, None) for licence, text in _iter_licence_texts()]
    entries += [(licence, None, digest) for licence, digest in LONG_LICENCE_DIGESTS]
    rows = [
        (licence, licence in PERMISSIVE_NAMES, *fields) for licence, *fields in entries
    ]
    schema = "licence string, permissive boolean, text string, text_digest string"
    return literal_table(spark, rows, schema)


def _iter_licence_texts() -> Iterator[tuple[str, str]]:
    full_texts = {
        "MIT": MIT,
        "ISC": ISC,
        "BSD-2-Clause": BSD.format(third_clause=""),
        "BSD-3-Clause": BSD.format(third_clause=BSD_THIRD_CLAUSE),
        "Apache-2.0": APACHE_HEADER,
    }
    for licence, text in full_texts.items():
        title = f"{PERMISSIVE_NAMES[licence][0]} License"
        titles = ("", title, f"The {title}", f"The {title} ({licence})")
        for heading in product(titles, ("", RIGHTS_RESERVED)):
            yield licence, "\n".join([*heading, text])
    for licence in ("MIT", "ISC", "Apache-2.0"):
        yield licence, full_texts[licence].partition("\n\n")[0]
    for version in (2, 3):
        yield f"GPL-{version}.0-or-later", GPL_HEADER.format(version=version)
    yield "MPL-2.0", MPL_HEADER
    yield "LicenseRef-All-Rights-Reserved", RIGHTS_RESERVED

    for licence, aliases in (PERMISSIVE_NAMES | RESTRICTIVE_NAMES).items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for notice in product(*NOTICE_PREFIXES, aliases, ("", "License")):
            yield licence, " ".join(notice)
