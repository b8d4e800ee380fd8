"""Templates for common license notices, labelled with SPDX-style identifiers."""

from itertools import product

# The standard notices and opening grants of widely used licenses.
NOTICES = (
    ("all-rights-reserved", "All rights reserved"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# License names and the phrases that introduce them.
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
NAMES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (license_id, f"the {name}, version {version}")
        for license_id, (name, version) in GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-{version}", name)
        for (code, terms), version in product(COMMONS_TERMS.items(), ("3.0", "4.0"))
        for name in (f"CC {code} {version}", f"a Creative Commons {terms} {version}")
    ),
)
LICENSE_PREFIXES = ("Licensed under", "Released under", "Distributed under")
GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation, either version {} of the License"
)

# Full texts of short licenses and complete file headers of long ones.
OPENINGS = dict(NOTICES)
CONTINUATIONS = {
    "MIT": (
        ", and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
        '"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT "
        "OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"
    ),
    "ISC": (
        '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO "
        "EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
        "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"
    ),
    "Apache-2.0": (
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        'to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License"
    ),
    "MPL-2.0": (
        ". If a copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0"
    ),
    "Unlicense": (
        ". Anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
        "software, either in source code form or as a compiled binary, for any purpose, commercial "
        "or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the "
        "author or authors of this software dedicate any and all copyright interest in the "
        "software to the public domain. We make this dedication for the benefit of the public at "
        "large and to the detriment of our heirs and successors. We intend this dedication to be "
        "an overt act of relinquishment in perpetuity of all present and future rights to this "
        'software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE "
        "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT "
        "OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE"
    ),
}
BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer."
)
BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the copyright holder."
)
BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE"
)
BSD_CLAUSES = {
    "BSD-2-Clause": (BSD_SOURCE, BSD_BINARY),
    "BSD-3-Clause": (BSD_SOURCE, BSD_BINARY, BSD_ENDORSEMENT),
    "BSD-4-Clause": (BSD_SOURCE, BSD_BINARY, BSD_ADVERTISING, BSD_ENDORSEMENT),
}
# Generate every header variant for every GNU license, so licenses differ only by name and version.
GNU_VERSIONS = (
    "as published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version",
    "version {version} as published by the Free Software Foundation",
)
GNU_ADDRESSES = (
    "see https://www.gnu.org/licenses",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA "
    "02110-1301 USA",
)
GNU_HEADERS = tuple(
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    f"the {{name}} {version_clause}. This program is distributed in the hope that it will be useful, but "
    "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
    "PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the "
    f"{{name}} along with this program. If not, {address}"
    for version_clause, address in product(GNU_VERSIONS, GNU_ADDRESSES)
)


def _bsd_text(clauses: tuple[str, ...]) -> str:
    numbered_clauses = " ".join(
        f"{number}. {clause}" for number, clause in enumerate(clauses, 1)
    )
    return f"{OPENINGS['BSD']}: {numbered_clauses} {BSD_DISCLAIMER}"


FULL_TEXTS = (
    *(
        (license_id, OPENINGS[license_id] + continuation)
        for license_id, continuation in CONTINUATIONS.items()
    ),
    *((license_id, _bsd_text(clauses)) for license_id, clauses in BSD_CLAUSES.items()),
    *(
        (license_id, header.format(name=name, version=version))
        for (license_id, (name, version)), header in product(
            GNU_LICENSES.items(), GNU_HEADERS
        )
    ),
)

COMMON_TEMPLATES = (
    *FULL_TEXTS,
    *NOTICES,
    *(
        (license_id, GNU_GRANT.format(*name_and_version))
        for license_id, name_and_version in GNU_LICENSES.items()
    ),
    *(
        (license_id, f"{prefix} {name}")
        for prefix, (license_id, name) in product(LICENSE_PREFIXES, NAMES)
    ),
)
