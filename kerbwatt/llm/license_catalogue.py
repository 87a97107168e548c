"""The default catalogue of licence texts and notices used for licence scanning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, substring_index

from kerbwatt.sources import filesystem

# The published text of short licences and standard headers, without copyright lines.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written
   permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
FULL_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": APACHE_HEADER,
}

# SPDX identifiers mapped to the aliases used in licence notices.
LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "GPL-2.0-only": ("GPLv2", "GPL-2.0", "GNU General Public License, version 2"),
    "GPL-3.0-only": ("GPLv3", "GPL-3.0", "GNU General Public License, version 3"),
    "LGPL-3.0-only": ("LGPLv3", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0-only": ("AGPLv3", "GNU Affero General Public License, version 3"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}
_NOTICE_PREFIXES = ("", "This work is ", "This project is ", "This software is ")
_VERBS = ("licensed", "released", "distributed")
_ARTICLES = ("", "the ", "a ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for full texts (titled and untitled) and one-line notices."""
    entries = [
        *FULL_TEXTS.items(),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    entries += [
        (license_id, f"{title}\n\n{text}")
        for license_id, text in FULL_TEXTS.items()
        for name in LICENSE_NAMES[license_id]
        for title in (name, f"The {name}", f"The {name} ({license_id})")
    ]
    entries += [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES
    ]
    entries += [
        (license_id, f"{prefix}{verb} under {article}{name}.")
        for license_id, aliases in LICENSE_NAMES.items()
        for name in (license_id, *aliases)
        for prefix in _NOTICE_PREFIXES
        for verb in _VERBS
        for article in _ARTICLES
    ]
    return spark.createDataFrame(entries, "license string, text string")


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one UTF-8 file per licence, such as the SPDX list.

    The ``license`` column is the file name without ``.txt``. Union the result with
    ``known_licenses`` to match against both catalogues.
    """
    files = spark.read.format("binaryFile").load(filesystem.escape_glob(directory))
    name = regexp_replace(substring_index("path", "/", -1), r"\.txt$", "")
    return files.select(
        name.alias("license"), col("content").cast("string").alias("text")
    )
