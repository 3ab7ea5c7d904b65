"""Names and notices of common licences, with the phrases that tell each one from its relatives.

Case and punctuation don't count. The key phrases stand in the order of the text.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    phrases: tuple[str, ...]


#: Short names of licence families, as people write them in running text.
NAMES = (
    Notice("mit", "mit license", ("mit license",)),
    Notice("apache", "apache license", ("apache license",)),
    Notice("gpl", "general public license", ("general public license",)),
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed.")
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, {}")

#: Notices as they stand in source files and at the end of texts.
NOTICES = (
    Notice("mit-permission",
           "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("mit-full",
           "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
           "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
           ("to deal in the software without restriction", "publish distribute sublicense and or sell copies",
            "this permission notice shall be included in all copies")),
    Notice("apache-2.0", "licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("apache-2.0-full",
           "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
           "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
           ("apache license version 2 0", "you may not use this file except in compliance with the license")),
    Notice("gpl-notice", _GNU_NOTICE.format("General Public License", ""),
           ("you can redistribute it and or modify it", "gnu general public license as published")),
    Notice("gpl-2.0-or-later",
           _GNU_NOTICE.format("General Public License", "either version 2 of the License, or (at your option) any later version."),
           ("gnu general public license as published", "either version 2 of the license")),
    Notice("gpl-2.0-only", _GNU_NOTICE.format("General Public License", "version 2 of the License."),
           ("gnu general public license as published", "free software foundation version 2 of the license")),
    Notice("gpl-3.0-or-later",
           _GNU_NOTICE.format("General Public License", "either version 3 of the License, or (at your option) any later version."),
           ("gnu general public license as published", "either version 3 of the license")),
    Notice("lgpl-2.1-or-later",
           _GNU_NOTICE.format("Lesser General Public License",
                              "either version 2.1 of the License, or (at your option) any later version."),
           ("gnu lesser general public license as published", "either version 2 1 of the license")),
    Notice("lgpl-3.0-or-later",
           _GNU_NOTICE.format("Lesser General Public License",
                              "either version 3 of the License, or (at your option) any later version."),
           ("gnu lesser general public license as published", "either version 3 of the license")),
    Notice("agpl-3.0-or-later",
           _GNU_NOTICE.format("Affero General Public License",
                              "either version 3 of the License, or (at your option) any later version."),
           ("gnu affero general public license as published", "either version 3 of the license")),
    Notice("bsd",
           "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
           ("redistribution and use in source and binary forms", "provided that the following conditions are met")),
    Notice("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER,
           ("redistributions of source code must retain", "redistributions in binary form must reproduce",
            "with the distribution this software is provided by")),
    Notice("bsd-3-clause",
           _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
           "endorse or promote products derived from this software without specific prior written permission. " + _BSD_DISCLAIMER,
           ("redistributions of source code must retain", "redistributions in binary form must reproduce", "neither the name of",
            "endorse or promote products derived from this software")),
    Notice("isc",
           "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
           ("permission to use copy modify and or distribute this software",)),
    Notice("zlib",
           "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
           "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for "
           "any purpose, including commercial applications, and to alter it and redistribute it freely",
           ("without any express or implied warranty", "permission is granted to anyone to use this software",
            "to alter it and redistribute it freely")),
    Notice("boost-1.0", "Distributed under the Boost Software License, Version 1.0.", ("boost software license version 1 0",)),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
           ("mozilla public license v 2 0",)),
    Notice("epl-2.0",
           "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
           ("eclipse public license 2 0",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain.",
           ("unencumbered software released into the public domain",)),
    Notice("cc-by-nc", "licensed under CC BY-NC", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under CC BY-SA", ("cc by sa",)),
    Notice("all-rights-reserved", "All rights reserved.", ("all rights reserved",)),
)
