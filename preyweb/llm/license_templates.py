"""Text templates for license detection, each tagged with its SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# License names as they appear in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""

_MIT_CONDITIONS = """
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software.
"""

_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

_APACHE_CONDITIONS = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "as is" basis, without warranties or conditions of any kind, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

COMMON_LICENSES = (
    *(
        LicenseTemplate(spdx_id, f"{prefix} {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("Apache-2.0", _APACHE_GRANT),
    LicenseTemplate("Apache-2.0", _APACHE_GRANT + _APACHE_CONDITIONS),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS.format(third_clause="")),
    LicenseTemplate("BSD-3-Clause", _BSD_TERMS.format(third_clause=_BSD_THIRD_CLAUSE)),
    LicenseTemplate("GPL-2.0", _GPL_HEADER.format(version=2)),
    LicenseTemplate("GPL-3.0", _GPL_HEADER.format(version=3)),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", _MIT_GRANT + _MIT_CONDITIONS),
    LicenseTemplate("MPL-2.0", _MPL_HEADER),
)
