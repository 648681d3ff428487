"""Notices and complete texts of common licences, and the words that tell them apart.

Names are SPDX identifiers where one exists.  ``-short`` marks a one-line statement and
``-text`` the complete licence; the plain name is the notice that stands in files.
"""

from __future__ import annotations

from pathlib import Path

_BSD_2 = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_4 = (
    " All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)

#: Licence name and notice.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "MIT-short": "Released under the MIT License.",
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "Apache-2.0-short": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": _BSD_2,
    "BSD-3-Clause": _BSD_2 + _BSD_3,
    "BSD-4-Clause": _BSD_2 + _BSD_4 + _BSD_3,
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)"
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work."
    ),
}

#: Phrases without which a text is not the named licence or version, however much else agrees.
TELLING = {
    "MIT-short": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "Apache-2.0-short": ["Apache License, Version 2.0"],
    "BSD-3-Clause": ["endorse or promote products"],
    "BSD-4-Clause": ["endorse or promote products", "All advertising materials"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License"],
    "Unlicense": ["unencumbered software", "public domain"],
    "CC0-1.0": ["waived all copyright"],
}

_GNU = [
    ("GPL", "General Public License", "program", ["1", "2", "3"]),
    ("LGPL", "Library General Public License", "library", ["2"]),
    ("LGPL", "Lesser General Public License", "library", ["2.1", "3"]),
    ("AGPL", "Affero General Public License", "program", ["3"]),
]
for _code, _title, _work, _versions in _GNU:
    for _version in _versions:
        _name = f"{_code}-{_version}" if "." in _version else f"{_code}-{_version}.0"
        _start = (
            f"This {_work} is free software; you can redistribute it and/or modify it under the terms of the GNU {_title} "
            f"as published by the Free Software Foundation; "
        )
        _end = (
            f" This {_work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {_title} for more details."
        )
        NOTICES[f"{_name}-or-later"] = (
            f"{_start}either version {_version} of the License, or (at your option) any later version.{_end}"
        )
        TELLING[f"{_name}-or-later"] = [f"GNU {_title}", f"version {_version} of the License", "any later version"]
        NOTICES[f"{_name}-only"] = f"{_start}version {_version} of the License.{_end}"
        TELLING[f"{_name}-only"] = [f"GNU {_title}", f"version {_version}"]
        NOTICES[f"{_name}-short"] = f"This work is licensed under the GNU {_title}, version {_version}."
        TELLING[f"{_name}-short"] = [f"GNU {_title}, version {_version}"]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _code, _title in _CREATIVE_COMMONS.items():
    for _version, _kind in (("3.0", "Unported"), ("4.0", "International")):
        _name = f"CC-{_code}-{_version}"
        NOTICES[_name] = f"This work is licensed under a Creative Commons {_title} {_version} {_kind} License."
        TELLING[_name] = [f"{_title} {_version}"]
        NOTICES[f"{_name}-short"] = f"Licensed under CC {_code} {_version}."
        TELLING[f"{_name}-short"] = [f"CC {_code} {_version}"]

for _file in sorted(Path(__file__).with_name("license_files").glob("*.txt")):
    NOTICES[f"{_file.stem}-text"] = _file.read_text(encoding="utf-8").strip()
TELLING |= {
    "BSD-3-Clause-text": ["endorse or promote products"],
    "GFDL-1.2-text": ["Version 1.2, November 2002"],
    "GFDL-1.3-text": ["Version 1.3, 3 November 2008"],
    "GPL-1.0-text": ["GNU General Public License Version 1"],
    "GPL-2.0-text": ["GNU General Public License Version 2"],
    "GPL-3.0-text": ["GNU General Public License Version 3"],
    "LGPL-2.0-text": ["GNU Library General Public License Version 2"],
    "LGPL-2.1-text": ["GNU Lesser General Public License Version 2.1"],
    "LGPL-3.0-text": ["GNU Lesser General Public License Version 3"],
    "MPL-1.1-text": ["Mozilla Public License Version 1.1"],
    "MPL-2.0-text": ["Mozilla Public License Version 2.0"],
    "CC-BY-SA-4.0-text": ["Attribution-ShareAlike 4.0"],
}
