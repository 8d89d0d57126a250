"""Wordings by which documents name their license.

There are the standard notices, the whole texts of short licenses, passages of long ones that no other
license has, and the short ways to name a license.  Short wordings are templates of their own, because a single other word
changes most of their shingles.  Where licenses differ in a version only, each template has
the version's number; a wording without it tells no license.  Naming a license is
enough, so a text that names several has them all.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Notices, and passages of full texts.
PASSAGES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("MIT",
     "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
     "Software, and to permit persons to whom the Software is furnished to do so"),
    ("MIT",
     "The above copyright notice and this permission notice shall be included in all copies or "
     "substantial portions of the Software."),
    ("ISC",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
     "fee is hereby granted, provided that the above copyright notice and this permission notice "
     "appear in all copies."),
    ("ISC",
     "Permission to use, copy, modify, and distribute this software for any purpose with or without "
     "fee is hereby granted, provided that the above copyright notice and this permission notice "
     "appear in all copies."),
    ("BSD",
     "Redistributions of source code must retain the above copyright notice, this list of conditions "
     "and the following disclaimer."),
    ("BSD",
     "Redistributions in binary form must reproduce the above copyright notice, this list of "
     "conditions and the following disclaimer in the documentation and/or other materials provided "
     "with the distribution."),
    ("AGPL-3.0",
     "The GNU Affero General Public License is a free, copyleft license for software and other kinds "
     "of works, specifically designed to ensure cooperation with the community in the case of network "
     "server software."),
    ("AGPL-3.0",
     "if you modify the Program, your modified version must prominently offer all users interacting "
     "with it remotely through a computer network (if your version supports such interaction) an "
     "opportunity to receive the Corresponding Source of your version"),
    ("CC0-1.0",
     "To the extent possible under law, the author has waived all copyright and related or neighboring "
     "rights to this work."),
    ("Apache-2.0",
     '"Object" form shall mean any form resulting from mechanical transformation or translation of a '
     "Source form, including but not limited to compiled object code, generated documentation, and "
     "conversions to other media types."),
    ("Apache-2.0",
     "(c) You must retain, in the Source form of any Derivative Works that You distribute, all "
     "copyright, patent, trademark, and attribution notices from the Source form of the Work, "
     "excluding those notices that do not pertain to any part of the Derivative Works; and"),
    ("Apache-2.0",
     "Unless required by applicable law or agreed to in writing, software distributed under the "
     'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
     "express or implied. See the License for the specific language governing permissions and "
     "limitations under the License."),
    ("GPL-2.0",
     "This General Public License applies to most of the Free Software Foundation's software and to "
     "any other program whose authors commit to using it. (Some other Free Software Foundation "
     "software is covered by the GNU Lesser General Public License instead.) You can apply it to your "
     "programs, too."),
    ("GPL-2.0",
     "c) Accompany it with the information you received as to the offer to distribute corresponding "
     "source code. (This alternative is allowed only for noncommercial distribution and only if you "
     "received the program in object code or executable form with such an offer, in accord with "
     "Subsection b above.)"),
    ("GPL-3.0",
     "For the developers' and authors' protection, the GPL clearly explains that there is no warranty "
     "for this free software. For both users' and authors' sake, the GPL requires that modified "
     "versions be marked as changed, so that their problems will not be attributed erroneously to "
     "authors of previous versions."),
    ("GPL-3.0",
     "Notwithstanding any other provision of this License, you have permission to link or combine any "
     "covered work with a work licensed under version 3 of the GNU Affero General Public License into "
     "a single combined work, and to convey the resulting work. The terms of this License will "
     "continue to apply to the part which is the covered work, but"),
    ("LGPL-2.1",
     "[This is the first released version of the Lesser GPL. It also counts as the successor of the "
     "GNU Library Public License, version 2, hence the version number 2.1.]"),
    ("LGPL-2.1",
     "Once this change is made in a given copy, it is irreversible for that copy, so the ordinary GNU "
     "General Public License applies to all subsequent copies and derivative works made from that "
     "copy."),
    ("LGPL-2.1",
     "c) Accompany the work with a written offer, valid for at least three years, to give the same "
     "user the materials specified in Subsection 6a, above, for a charge no more than the cost of "
     "performing this distribution."),
    ("LGPL-3.0",
     "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
     "version 3 of the GNU General Public License, supplemented by the additional permissions listed "
     "below."),
    ("LGPL-3.0",
     "If you modify a copy of the Library, and, in your modifications, a facility refers to a function "
     "or data to be supplied by an Application that uses the facility (other than as an argument "
     "passed when the facility is invoked), then you may convey a copy of the modified version:"),
    ("LGPL-3.0",
     "If the Library as you received it specifies that a proxy can decide whether future versions of "
     "the GNU Lesser General Public License shall apply, that proxy's public statement of acceptance "
     "of any version is permanent authorization for you to choose that version for the Library."),
    ("MPL-2.0",
     '1.4. "Covered Software" means Source Code Form to which the initial Contributor has attached the '
     "notice in Exhibit A, the Executable Form of such Source Code Form, and Modifications of such "
     "Source Code Form, in each case including portions thereof."),
    ("MPL-2.0",
     "All distribution of Covered Software in Source Code Form, including any Modifications that You "
     "create or to which You contribute, must be under the terms of this License. You must inform "
     "recipients that the Source Code Form of the Covered Software is governed by the terms of this "
     "License, and how they can obtain a copy of this License. You"),
    ("MPL-2.0",
     "5.3. In the event of termination under Sections 5.1 or 5.2 above, all end user license "
     "agreements (excluding distributors and resellers) which have been validly granted by You or Your "
     "distributors under this License prior to termination shall survive termination."),
    ("MPL-2.0",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
     "of the MPL was not distributed with this file, You can obtain one at "
     "http://mozilla.org/MPL/2.0/."),
    ("CC0-1.0",
     "CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. DISTRIBUTION "
     "OF THIS DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP. CREATIVE COMMONS PROVIDES THIS "
     'INFORMATION ON AN "AS-IS" BASIS. CREATIVE COMMONS MAKES NO WARRANTIES REGARDING THE USE OF THIS '
     "DOCUMENT OR THE INFORMATION OR WORKS PROVIDED HEREUNDER, AND DISCLAIMS LIABILITY FOR DAMAGES "
     "RESULTING FROM THE USE"),
    ("CC0-1.0",
     "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and "
     "Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "
     '"owner") of an original work of authorship and/or a database (each, a "Work").'),
    ("CC0-1.0",
     "1. Copyright and Related Rights. A Work made available under CC0 may be protected by copyright "
     'and related or neighboring rights ("Copyright and Related Rights"). Copyright and Related Rights '
     "include, but are not limited to, the following:"),
)

#: Whole texts of the short licenses, without title and copyright line.
WHOLE_TEXTS = (
    ("MIT", """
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
"""),
    ("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""),
    ("BSD", """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""),
    ("Zlib", """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
"""),
)

#: License, full name and short name of the GNU licenses, with their version.
GNU = (
    ("GPL-2.0", "General Public License", "GPL", "2"),
    ("GPL-3.0", "General Public License", "GPL", "3"),
    ("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "LGPL", "3"),
    ("AGPL-3.0", "Affero General Public License", "AGPL", "3"),
)

#: Licenses whose name alone has fewer words than a shingle, so the words before it belong to the wording.
SHORT_NAMES = (
    ("MIT", "MIT"), ("ISC", "ISC"), ("BSD", "BSD"), ("BSD", "3-Clause BSD"), ("BSD", "2-Clause BSD"), ("BSD", "BSD 3-Clause"),
    ("BSD", "BSD 2-Clause"), ("Apache-2.0", "Apache 2.0"), ("MPL-2.0", "MPL 2.0"), ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0"),
)
VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "offered", "shared",
         "is", "are", "code", "software")

#: Other wordings of five words or more.
NAMES = (
    ("MIT", "The MIT License (MIT) Copyright"), ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache Software License 2.0"),
    ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "under Apache License 2.0"),
    ("Apache-2.0", "License-Identifier: Apache-2.0"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License v2.0"), ("MPL-2.0", "License-Identifier: MPL-2.0"),
    ("BSD", "License-Identifier: BSD-3-Clause"), ("BSD", "License-Identifier: BSD-2-Clause"),
    ("CC0-1.0", "License-Identifier: CC0-1.0"), ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"), ("CC0-1.0", "Creative Commons CC0 1.0"),
    ("CC-BY-4.0", "under CC BY 4.0"), ("CC-BY-4.0", "under a CC BY 4.0"), ("CC-BY-4.0", "the CC BY 4.0"),
    ("CC-BY-4.0", "CC BY 4.0 license"), ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"), ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
)

#: Names and sentences of licenses that differ from those above in their terms.
OTHERS = (
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"), ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"), ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives 4.0 International"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"), ("CC-BY-ND-4.0", "Attribution-NoDerivatives 4.0 International"),
    ("CC-BY-3.0", "Creative Commons Attribution 3.0"), ("CC-BY-3.0", "Attribution 3.0 Unported License"),
    ("EPL-2.0", "Eclipse Public License 2.0"), ("EPL-2.0", "Eclipse Public License, version 2.0"), ("EPL-2.0", "Eclipse Public License v2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"),
)

#: Identifiers with fewer words than a shingle; they count only word for word.
IDENTIFIERS = (
    ("MIT", "SPDX-License-Identifier: MIT"), ("ISC", "SPDX-License-Identifier: ISC"), ("Zlib", "SPDX-License-Identifier: Zlib"),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"), ("MIT", "MIT licensed"), ("MIT", "the MIT License"), ("ISC", "the ISC License"),
    ("GPL-2.0", "GPLv2"), ("GPL-2.0", "GNU GPL v2"), ("GPL-3.0", "GPLv3"), ("GPL-3.0", "GNU GPL v3"),
    ("LGPL-3.0", "LGPLv3"), ("LGPL-3.0", "GNU LGPL v3"), ("AGPL-3.0", "AGPLv3"), ("AGPL-3.0", "GNU AGPL v3"),
)


def _gnu_wordings(name: str, short: str, version: str) -> Iterator[str]:
    for choice in ("either version", "version"):
        yield (f"under the terms of the GNU {name} as published by the Free Software Foundation, "
               f"{choice} {version} of the License")
    yield f"under the terms of version {version} of the GNU {name}"
    full = version if "." in version else f"{version}.0"
    for number in dict.fromkeys((version, full)):
        yield from (f"GNU {name}, version {number}", f"GNU {name} v{number}", f"the GNU {name} {number}")
        yield from (f"the GNU {short} version {number}", f"under GNU {short} version {number}", f"the GNU {short} v{number} license")
        yield from (f"under the {short} version {number}", f"under the {short} v{number} license", f"the terms of the {short}v{number}")
        yield from (f"{verb} under the {short}v{number} license" for verb in VERBS)
        yield from (f"{verb} licensed under the {short}v{number}" for verb in ("is", "are", "and", "code"))
    yield from (f"License-Identifier: {short}-{full}", f"under the {short}-{full}")


def _short_wordings(name: str) -> Iterator[str]:
    for spelling in ("License", "Licence"):
        yield from (f"{verb} under {article} {name} {spelling}" for verb in VERBS for article in ("the", "an" if name[0] in "AIM" else "a"))
        yield from (f"terms of the {name} {spelling}", f"subject to the {name} {spelling}")


NOTICES = (
    *PASSAGES,
    *NAMES,
    *OTHERS,
    *IDENTIFIERS,
    *((license, text) for license, *names in GNU for text in _gnu_wordings(*names)),
    *((license, text) for license, name in SHORT_NAMES for text in _short_wordings(name)),
    *WHOLE_TEXTS,
)
