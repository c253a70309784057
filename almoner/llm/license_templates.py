"""Notices, standard headers and texts of common licenses, labeled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text that identifies a license."""

    license: str
    text: str


# Grants no rights and appears in many license headers, so any other match takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD_TWO_CLAUSES,
    "BSD-3-Clause": _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    "GPL-2.0": _GNU_HEADER.format(kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version="3"),
    "Unlicense": _UNLICENSE,
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES = (
    *(LicenseTemplate(spdx_id, text) for spdx_id, text in _LICENSE_TEXTS.items()),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}.")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in ("This work is licensed under", "Released under")
    ),
)
