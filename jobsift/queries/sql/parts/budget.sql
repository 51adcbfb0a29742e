CASE WHEN length($1) < 4 OR $1 IN ('csharp', 'cpp', 'dotnet', 'aspdotnet', 'nodejs', 'vuejs',
                                   'nextjs', 'fsharp', 'objectivec') THEN 0
     WHEN length($1) < 8 THEN 1 ELSE 2 END
