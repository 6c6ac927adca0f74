"""Built-in licence reference data: short public licence texts, standard headers, and one-line notices.

Licences are keyed by SPDX identifier. For the full SPDX list, use `read_licence_texts` on its directory of texts.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from bunkflow.operators.summaries import create_literal_df

# Licence and header texts, as officially published.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_APACHE_HEADER_END = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Each licence's full text and the optional titles that may precede it.
_TEXTS = {
    "MIT": (_MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER, ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
        ["BSD 3-Clause License"],
    ),
    "ISC": (
        _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
        ["ISC License", "The ISC License"],
    ),
    "0BSD": (_ISC_GRANT + _ISC_DISCLAIMER, ["BSD Zero Clause License"]),
}

_HEADERS = [
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", _APACHE_HEADER + _APACHE_HEADER_END),
    ("GPL-2.0-or-later", _GPL_HEADER.format(version=2)),
    ("GPL-3.0-or-later", _GPL_HEADER.format(version=3)),
    ("MPL-2.0", _MPL_HEADER),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

# One-line notices are generated from every combination of subject, verb and licence name.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_NAMES = {
    "MIT": ["the MIT License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "GPL-2.0-only": [
        "the GNU General Public License, version 2",
        "the GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0-only": [
        "the GNU General Public License, version 3",
        "the GNU General Public License v3.0",
        "GPLv3",
    ],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
}


def get_known_texts() -> list[tuple[str, str]]:
    """Return (licence, text) pairs for all built-in licence texts, headers, SPDX tags and notices."""
    texts = [
        (licence, f"{title}\n{text}")
        for licence, (text, titles) in _TEXTS.items()
        for title in ["", *titles]
    ]
    tags = [
        (licence, f"SPDX-License-Identifier: {licence}")
        for licence in {*_TEXTS, *_NAMES, *dict(_HEADERS)}
    ]
    notices = [
        (licence, " ".join(parts))
        for licence, names in _NAMES.items()
        for parts in product(_SUBJECTS, _VERBS, [licence, *names])
    ]
    return [*texts, *_HEADERS, *sorted(tags), *notices]


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Return `get_known_texts` as a DataFrame with `licence` and `text` columns."""
    return create_literal_df(spark, get_known_texts(), licence="string", text="string")


def read_licence_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read each `<licence>.txt` file in a directory into a row with `licence` and `text` columns."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(
        regexp_replace(file_name, r"\.txt$", "").alias("licence"),
        col("value").alias("text"),
    )
